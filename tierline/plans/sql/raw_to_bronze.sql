-- Bronze outcome per snapshot dataset: element and distinct field counts.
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
, s AS (
  SELECT r.*, min(requested_at) OVER (PARTITION BY run_id) AS run_start FROM r
), w AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY run_start DESC, run_id DESC, position DESC, response_id DESC) AS rn
  FROM s WHERE reason IS NULL
)
, t AS (
  SELECT dataset, payload, json_type(payload) = 'ARRAY' AS is_array,
    CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END AS els
  FROM w WHERE rn = 1
), o AS (
  SELECT dataset, els, CASE
    WHEN NOT is_array OR NOT coalesce(list_bool_and([json_type(x) = 'OBJECT' for x in els]), true) THEN 'not_array'
    WHEN len(els) = 0 THEN 'empty' END AS reason
  FROM t
)
SELECT dataset, CAST(CASE WHEN reason IS NULL THEN len(els) END AS BIGINT) AS rows,
  CAST(CASE WHEN reason IS NULL THEN len(list_distinct(flatten([json_keys(x) for x in els]))) END AS INTEGER) AS columns,
  reason IS NULL AS ok, reason
FROM o
