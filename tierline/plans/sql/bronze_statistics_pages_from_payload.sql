-- Bronze statistics_pages typed from the latest accepted statistics_pages payload, one row per array element.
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
, p AS (
  SELECT payload FROM w WHERE rn = 1 AND dataset = 'statistics_pages' AND json_type(payload) = 'ARRAY'
    AND json_array_length(payload) > 0
    AND list_bool_and([json_type(x) = 'OBJECT' for x in json_extract(payload, '$[*]')])
), el AS (
  SELECT unnest(json_extract(payload, '$[*]')) AS e FROM p
)
SELECT
  CASE json_type(e, '$."page_id"')
    WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$."page_id"') AS BIGINT)
    WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$."page_id"') AS BIGINT)
    WHEN 'DOUBLE' THEN CASE WHEN json_extract(e, '$."page_id"')::DOUBLE = floor(json_extract(e, '$."page_id"')::DOUBLE) THEN TRY_CAST(json_extract(e, '$."page_id"')::DOUBLE AS BIGINT) END
    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(e, '$."page_id"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$."page_id"') AS BIGINT) END
  END AS "page_id",
  CASE json_type(e, '$."uri"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."uri"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."uri"')::VARCHAR END AS "uri",
  CASE json_type(e, '$."type"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."type"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."type"')::VARCHAR END AS "type",
  CASE json_type(e, '$."date"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."date"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."date"')::VARCHAR END AS "date",
  CASE json_type(e, '$."count"')
    WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$."count"') AS BIGINT)
    WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$."count"') AS BIGINT)
    WHEN 'DOUBLE' THEN CASE WHEN json_extract(e, '$."count"')::DOUBLE = floor(json_extract(e, '$."count"')::DOUBLE) THEN TRY_CAST(json_extract(e, '$."count"')::DOUBLE AS BIGINT) END
    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(e, '$."count"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$."count"') AS BIGINT) END
  END AS "count",
  CASE json_type(e, '$."id"')
    WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$."id"') AS BIGINT)
    WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$."id"') AS BIGINT)
    WHEN 'DOUBLE' THEN CASE WHEN json_extract(e, '$."id"')::DOUBLE = floor(json_extract(e, '$."id"')::DOUBLE) THEN TRY_CAST(json_extract(e, '$."id"')::DOUBLE AS BIGINT) END
    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(e, '$."id"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$."id"') AS BIGINT) END
  END AS "id"
FROM el
