-- Bronze posts typed from the latest accepted posts payload, one row per array element.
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
  SELECT payload FROM w WHERE rn = 1 AND dataset = 'posts' AND json_type(payload) = 'ARRAY'
    AND json_array_length(payload) > 0
    AND list_bool_and([json_type(x) = 'OBJECT' for x in json_extract(payload, '$[*]')])
), el AS (
  SELECT unnest(json_extract(payload, '$[*]')) AS e FROM p
)
SELECT
  CASE json_type(e, '$."ID"')
    WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$."ID"') AS BIGINT)
    WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$."ID"') AS BIGINT)
    WHEN 'DOUBLE' THEN CASE WHEN json_extract(e, '$."ID"')::DOUBLE = floor(json_extract(e, '$."ID"')::DOUBLE) THEN TRY_CAST(json_extract(e, '$."ID"')::DOUBLE AS BIGINT) END
    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(e, '$."ID"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$."ID"') AS BIGINT) END
  END AS "ID",
  CASE json_type(e, '$."post_date"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_date"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_date"')::VARCHAR END AS "post_date",
  CASE json_type(e, '$."post_date_gmt"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_date_gmt"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_date_gmt"')::VARCHAR END AS "post_date_gmt",
  CASE json_type(e, '$."post_title"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_title"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_title"')::VARCHAR END AS "post_title",
  CASE json_type(e, '$."post_excerpt"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_excerpt"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_excerpt"')::VARCHAR END AS "post_excerpt",
  CASE json_type(e, '$."post_status"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_status"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_status"')::VARCHAR END AS "post_status",
  CASE json_type(e, '$."comment_status"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."comment_status"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."comment_status"')::VARCHAR END AS "comment_status",
  CASE json_type(e, '$."ping_status"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."ping_status"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."ping_status"')::VARCHAR END AS "ping_status",
  CASE json_type(e, '$."post_name"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_name"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_name"')::VARCHAR END AS "post_name",
  CASE json_type(e, '$."to_ping"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."to_ping"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."to_ping"')::VARCHAR END AS "to_ping",
  CASE json_type(e, '$."pinged"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."pinged"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."pinged"')::VARCHAR END AS "pinged",
  CASE json_type(e, '$."post_modified"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_modified"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_modified"')::VARCHAR END AS "post_modified",
  CASE json_type(e, '$."post_modified_gmt"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_modified_gmt"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_modified_gmt"')::VARCHAR END AS "post_modified_gmt",
  CASE json_type(e, '$."post_content_filtered"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_content_filtered"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_content_filtered"')::VARCHAR END AS "post_content_filtered",
  CASE json_type(e, '$."post_parent"')
    WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$."post_parent"') AS BIGINT)
    WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$."post_parent"') AS BIGINT)
    WHEN 'DOUBLE' THEN CASE WHEN json_extract(e, '$."post_parent"')::DOUBLE = floor(json_extract(e, '$."post_parent"')::DOUBLE) THEN TRY_CAST(json_extract(e, '$."post_parent"')::DOUBLE AS BIGINT) END
    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(e, '$."post_parent"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$."post_parent"') AS BIGINT) END
  END AS "post_parent",
  CASE json_type(e, '$."guid"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."guid"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."guid"')::VARCHAR END AS "guid",
  CASE json_type(e, '$."menu_order"')
    WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$."menu_order"') AS BIGINT)
    WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$."menu_order"') AS BIGINT)
    WHEN 'DOUBLE' THEN CASE WHEN json_extract(e, '$."menu_order"')::DOUBLE = floor(json_extract(e, '$."menu_order"')::DOUBLE) THEN TRY_CAST(json_extract(e, '$."menu_order"')::DOUBLE AS BIGINT) END
    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(e, '$."menu_order"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$."menu_order"') AS BIGINT) END
  END AS "menu_order",
  CASE json_type(e, '$."post_type"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_type"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_type"')::VARCHAR END AS "post_type",
  CASE json_type(e, '$."post_mime_type"') WHEN 'VARCHAR' THEN json_extract_string(e, '$."post_mime_type"') WHEN 'NULL' THEN NULL
    ELSE json_extract(e, '$."post_mime_type"')::VARCHAR END AS "post_mime_type",
  CASE json_type(e, '$."comment_count"')
    WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, '$."comment_count"') AS BIGINT)
    WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, '$."comment_count"') AS BIGINT)
    WHEN 'DOUBLE' THEN CASE WHEN json_extract(e, '$."comment_count"')::DOUBLE = floor(json_extract(e, '$."comment_count"')::DOUBLE) THEN TRY_CAST(json_extract(e, '$."comment_count"')::DOUBLE AS BIGINT) END
    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(e, '$."comment_count"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$."comment_count"') AS BIGINT) END
  END AS "comment_count"
FROM el
