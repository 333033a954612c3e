-- The 20 results of the silver page-view ruleset (as_of 2026-01-01 00:00:00).
WITH s AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(date, 1, 4) <> '0000' THEN TRY_CAST(date AS TIMESTAMP) END AS t,
    id IN (SELECT ID FROM posts WHERE ID IS NOT NULL) AS hit
  FROM statistics_pages
), a AS (
  SELECT count(*) AS n, count(DISTINCT page_id) AS dk, count(*) - count(page_id) AS nk,
    count(uri) AS c5, count(type) AS c6, count(date) AS c7,
    count(*) FILTER (WHERE t <= TIMESTAMP '2026-01-01 00:00:00') AS c8,
    count(count) AS c9, count(*) FILTER (WHERE count > 0 AND count < 1000) AS c10, count(id) AS c11,
    count(*) FILTER (WHERE hit) AS c12, count(t) AS c13,
    count(*) FILTER (WHERE t <= TIMESTAMP '2026-01-01 00:00:00') AS c14,
    count(t) AS c15, count(*) FILTER (WHERE year(t) >= 2021) AS c16,
    count(t) AS c17, count(*) FILTER (WHERE month(t) > 0 AND month(t) < 13) AS c18,
    count(t) AS c19, count(*) FILTER (WHERE day(t) > 0 AND day(t) < 32) AS c20
  FROM s
), r AS (
  SELECT 1 AS position, NULL::VARCHAR AS column_name, 10.0 AS metric, true AS ok, n FROM a
  UNION ALL SELECT 2, NULL, n::DOUBLE, n > 0, 1 FROM a
  UNION ALL SELECT 3, NULL, CASE WHEN n = 0 THEN NULL ELSE 1.0 END, n > 0, n FROM a
  UNION ALL SELECT 4, 'page_id', CASE WHEN n = 0 THEN NULL ELSE dk::DOUBLE / n END, nk = 0 AND dk = n, n FROM a
  UNION ALL SELECT 12, 'id', CASE WHEN n = 0 THEN NULL ELSE c12::DOUBLE / n END, c12::DOUBLE / n >= 0.9, n FROM a
  UNION ALL SELECT p, c, CASE WHEN n = 0 THEN NULL ELSE v::DOUBLE / n END, v = n, n
  FROM a, LATERAL (VALUES (5, 'uri', c5), (6, 'type', c6), (7, 'date', c7), (8, 'date_todate', c8),
    (9, 'count', c9), (10, 'count', c10), (11, 'id', c11), (13, 'date_todate', c13),
    (14, 'date_todate', c14), (15, 'date_year', c15), (16, 'date_year', c16), (17, 'date_month', c17),
    (18, 'date_month', c18), (19, 'date_day', c19), (20, 'date_day', c20)) AS t(p, c, v)
)
SELECT CAST(position AS INTEGER) AS position, column_name, CAST(metric AS DOUBLE) AS metric,
  CASE WHEN position IN (1, 2, 3, 12) THEN coalesce(ok, false) ELSE (n = 0 OR coalesce(ok, false)) END AS passed
FROM r
