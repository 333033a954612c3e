-- Route of each distinct lookup: 'store' on success, else 'failure'.
WITH l AS (SELECT DISTINCT ON (lookup_id) * FROM vehicle_lookups)
SELECT lookup_id, CASE WHEN function_error IS NULL AND json_valid(payload)
    AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.statusCode') IN ('BIGINT', 'UBIGINT')
    AND json_extract(payload, '$.statusCode')::BIGINT = 200
    AND json_type(payload, '$.body') = 'OBJECT'
    AND coalesce(json_type(payload, '$.body.registrationNumber'), 'NULL') <> 'NULL'
  THEN 'store' ELSE 'failure' END AS route
FROM l
