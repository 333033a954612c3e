-- One alert per refresh run with failed fetches.
WITH n AS (
  SELECT *, string_split(url, '/') AS parts FROM api_responses
), d AS (
  SELECT *, CASE WHEN len(parts) < 2 THEN ''
                 WHEN strpos(parts[-2], '_') > 0 THEN regexp_extract(parts[-2], '^(?s)(.*)_', 1)
                 ELSE substr(parts[-2], 1, greatest(length(parts[-2]) - 1, 0)) END AS dataset
  FROM n
), r AS (
  SELECT *, CASE
    WHEN regexp_full_match(dataset, '\s*') THEN 'no_name'
    WHEN status_code IS NULL OR status_code <> 200 THEN 'http_status'
    WHEN payload IS NULL OR NOT json_valid(payload) THEN 'bad_json'
    WHEN json_type(payload) = 'NULL'
      OR (json_type(payload) = 'BOOLEAN' AND NOT payload::JSON::BOOLEAN)
      OR (json_type(payload) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND payload::JSON::DOUBLE = 0)
      OR (json_type(payload) = 'VARCHAR' AND json_extract_string(payload, '$') = '')
      OR (json_type(payload) = 'ARRAY' AND json_array_length(payload) = 0)
      OR (json_type(payload) = 'OBJECT' AND len(json_keys(payload)) = 0) THEN 'empty_payload'
  END AS reason
  FROM d
)
SELECT run_id, 'data_wordpress_api_raw: Ran With Failures' AS subject,
  'data_wordpress_api_raw ran with ' || count(*) FILTER (WHERE reason IS NOT NULL) || ' errors.  Please check logs.' AS message
FROM r GROUP BY run_id HAVING count(*) FILTER (WHERE reason IS NOT NULL) > 0
