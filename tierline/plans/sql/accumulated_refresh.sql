-- Gold rows of the latest sighting of every post and page-view row over all recorded fetches.
WITH d AS (
  SELECT *, string_split(url, '/') AS parts, min(requested_at) OVER (PARTITION BY run_id) AS run_start FROM api_responses
), f AS (
  SELECT *, regexp_extract(parts[-2], '^(?s)(.*)_', 1) AS dataset, json_extract(payload, '$[*]') AS elements
  FROM d WHERE status_code = 200 AND json_valid(payload) AND json_type(payload) = 'ARRAY'
), e AS (
  SELECT dataset, run_start, run_id, position, response_id, unnest(elements) AS e, generate_subscripts(elements, 1) AS place
  FROM f WHERE dataset IN ('posts', 'statistics_pages') AND list_bool_and([json_type(x) = 'OBJECT' for x in elements])
), t AS (
  SELECT *, CASE json_type(e, k) WHEN 'VARCHAR' THEN json_extract_string(e, k) ELSE json_extract(e, k)::VARCHAR END AS key
  FROM (SELECT *, CASE dataset WHEN 'posts' THEN '$.ID' ELSE '$.page_id' END AS k FROM e)
), l AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, TRY_CAST(key AS BIGINT)
    ORDER BY run_start DESC, run_id DESC, position DESC, response_id DESC, place DESC) AS rn
  FROM t WHERE TRY_CAST(key AS BIGINT) IS NOT NULL
), p AS (
  SELECT key::BIGINT AS id, e, CASE WHEN regexp_full_match(json_extract_string(e, '$.post_date'),
    '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(json_extract_string(e, '$.post_date') AS TIMESTAMP) END AS d
  FROM l WHERE rn = 1 AND dataset = 'posts' AND starts_with(json_extract_string(e, '$.post_type'), 'post')
), s AS (
  SELECT key::BIGINT AS page_id, e, CASE WHEN regexp_full_match(json_extract_string(e, '$.date'),
    '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(json_extract_string(e, '$.date') AS TIMESTAMP) END AS d
  FROM l WHERE rn = 1 AND dataset = 'statistics_pages'
)
SELECT p.id AS "post_ID", json_extract_string(p.e, '$.post_title') AS post_title, json_extract_string(p.e, '$.post_status') AS post_status,
  TRY_CAST(json_extract_string(p.e, '$.post_parent') AS BIGINT) AS post_parent, json_extract_string(p.e, '$.post_type') AS post_type,
  p.d AS post_date, year(p.d) AS post_date_year, month(p.d) AS post_date_month, day(p.d) AS post_date_day,
  s.page_id AS statistics_id, s.d AS statistics_date, TRY_CAST(json_extract_string(s.e, '$.count') AS BIGINT) AS statistics_count,
  year(s.d) AS statistics_date_year, month(s.d) AS statistics_date_month, day(s.d) AS statistics_date_day
FROM s JOIN p ON TRY_CAST(json_extract_string(s.e, '$.id') AS BIGINT) = p.id
