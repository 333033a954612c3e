-- Each distinct lookup that did not reach the store, with the first reason that applies.
WITH l AS (SELECT DISTINCT ON (lookup_id) * FROM vehicle_lookups), p AS (
  SELECT *, coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS is_obj,
    CASE WHEN coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false)
          AND json_type(payload, '$.statusCode') IN ('BIGINT', 'UBIGINT')
         THEN json_extract(payload, '$.statusCode')::INTEGER END AS status_code
  FROM l
), r AS (
  SELECT *, CASE WHEN function_error IS NOT NULL THEN 'function_error'
      WHEN NOT is_obj OR status_code IS NULL THEN 'bad_payload'
      WHEN status_code <> 200 THEN 'status'
      WHEN json_type(payload, '$.body') IS DISTINCT FROM 'OBJECT'
        OR coalesce(json_type(payload, '$.body.registrationNumber'), 'NULL') = 'NULL' THEN 'bad_body' END AS reason
  FROM p
)
SELECT lookup_id, registration, requested_at, attempt, reason, status_code, function_error AS error,
  CASE WHEN function_error IS NOT NULL THEN function_error IN ('ServiceException', 'ProviderException',
    'SdkClientException', 'TooManyRequestsException') END AS transient
FROM r WHERE reason IS NOT NULL
