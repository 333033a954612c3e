-- Fields and JSON kinds of the objects inside every accepted array payload, per dataset.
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
, el AS (
  SELECT response_id, dataset, unnest(json_extract(payload, '$[*]')) AS e
  FROM r WHERE reason IS NULL AND json_type(payload) = 'ARRAY'
), kv AS (
  SELECT response_id, dataset, unnest(json_keys(e)) AS field, e FROM el WHERE json_type(e) = 'OBJECT'
), k AS (
  SELECT response_id, dataset, field, CASE json_type(json_extract(e, '$."' || field || '"'))
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
  FROM kv
)
SELECT dataset, field, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT response_id) AS BIGINT) AS responses,
  list_sort(list_distinct(list(kind))) AS kinds
FROM k GROUP BY dataset, field
