-- After every run: the fetch that each dataset's stored table comes from, and its age in runs.
WITH n AS (
  SELECT *, string_split(url, '/') AS parts FROM api_responses
), r AS (
  SELECT run_id, row_number() OVER (ORDER BY min(requested_at), run_id) AS number FROM api_responses GROUP BY run_id
), a AS (
  SELECT *, CASE WHEN strpos(parts[-2], '_') > 0 THEN regexp_extract(parts[-2], '^(?s)(.*)_', 1)
                 ELSE substr(parts[-2], 1, greatest(length(parts[-2]) - 1, 0)) END AS dataset
  FROM n WHERE status_code = 200 AND json_valid(payload) AND payload NOT SIMILAR TO '\s*(\[\s*\]|\{\s*\}|null|false|""|-?0([.]0+)?)\s*'
), l AS (
  SELECT run_id, dataset, arg_max(response_id, (position, response_id)) AS response_id, arg_max(payload, (position, response_id)) AS payload
  FROM a GROUP BY run_id, dataset
), t AS (
  SELECT run_id, dataset, response_id, json_array_length(payload) AS rows FROM l
  WHERE json_type(payload) = 'ARRAY' AND list_bool_and([json_type(x) = 'OBJECT' for x in json_extract(payload, '$[*]')])
), g AS (
  SELECT r.run_id, r.number, d.dataset, t.response_id, t.rows, CASE WHEN t.response_id IS NOT NULL THEN r.number END AS stored
  FROM r CROSS JOIN (SELECT unnest(['posts', 'statistics_pages', 'terms', 'term_taxonomy', 'term_relationship']) AS dataset) d
  LEFT JOIN t ON t.run_id = r.run_id AND t.dataset = d.dataset
), h AS (
  SELECT *, last_value(response_id IGNORE NULLS) OVER w AS held, last_value(rows IGNORE NULLS) OVER w AS held_rows,
    last_value(stored IGNORE NULLS) OVER w AS since
  FROM g WINDOW w AS (PARTITION BY dataset ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, dataset, response_id IS NOT NULL AS refreshed, held AS response_id, coalesce(held_rows, 0)::BIGINT AS rows,
  number - since AS stale_runs, held IS NOT NULL AS ok, CASE WHEN held IS NULL THEN 'empty' END AS reason
FROM h
