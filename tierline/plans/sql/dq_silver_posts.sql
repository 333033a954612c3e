-- The 27 results of the silver posts ruleset (as_of 2026-01-01 00:00:00).
WITH s AS (
  SELECT *,
    CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(post_date, 1, 4) <> '0000' THEN TRY_CAST(post_date AS TIMESTAMP) END AS dt,
    CASE WHEN regexp_full_match(post_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(post_modified, 1, 4) <> '0000' THEN TRY_CAST(post_modified AS TIMESTAMP) END AS mt
  FROM posts
), a AS (
  SELECT count(*) AS n, count(DISTINCT ID) AS dk, count(*) - count(ID) AS nk,
    count(post_date) AS c5, count(post_title) AS c6, count(post_status) AS c7, count(post_modified) AS c8,
    count(post_parent) AS c9, count(*) FILTER (WHERE post_parent >= 0) AS c10, count(post_type) AS c11,
    count(dt) AS c12, count(*) FILTER (WHERE dt <= TIMESTAMP '2026-01-01 00:00:00') AS c13,
    count(dt) AS c14, count(*) FILTER (WHERE year(dt) >= 2021) AS c15,
    count(dt) AS c16, count(*) FILTER (WHERE month(dt) > 0 AND month(dt) < 13) AS c17,
    count(dt) AS c18, count(*) FILTER (WHERE day(dt) > 0 AND day(dt) < 32) AS c19,
    count(mt) AS c20, count(*) FILTER (WHERE mt <= TIMESTAMP '2026-01-01 00:00:00') AS c21,
    count(mt) AS c22, count(*) FILTER (WHERE year(mt) >= 2021) AS c23,
    count(mt) AS c24, count(*) FILTER (WHERE month(mt) > 0 AND month(mt) < 13) AS c25,
    count(mt) AS c26, count(*) FILTER (WHERE day(mt) > 0 AND day(mt) < 32) AS c27
  FROM s
), r AS (
  SELECT 1 AS position, NULL::VARCHAR AS column_name, 15.0 AS metric, true AS ok, n FROM a
  UNION ALL SELECT 2, NULL, n::DOUBLE, n > 0, 1 FROM a
  UNION ALL SELECT 3, NULL, CASE WHEN n = 0 THEN NULL ELSE 1.0 END, n > 0, n FROM a
  UNION ALL SELECT 4, 'ID', CASE WHEN n = 0 THEN NULL ELSE dk::DOUBLE / n END, nk = 0 AND dk = n, n FROM a
  UNION ALL SELECT p, c, CASE WHEN n = 0 THEN NULL ELSE v::DOUBLE / n END, v = n, n
  FROM a, LATERAL (VALUES (5, 'post_date', c5), (6, 'post_title', c6), (7, 'post_status', c7),
    (8, 'post_modified', c8), (9, 'post_parent', c9), (10, 'post_parent', c10), (11, 'post_type', c11),
    (12, 'post_date_todate', c12), (13, 'post_date_todate', c13), (14, 'post_date_year', c14),
    (15, 'post_date_year', c15), (16, 'post_date_month', c16), (17, 'post_date_month', c17),
    (18, 'post_date_day', c18), (19, 'post_date_day', c19), (20, 'post_modified_todate', c20),
    (21, 'post_modified_todate', c21), (22, 'post_modified_year', c22), (23, 'post_modified_year', c23),
    (24, 'post_modified_month', c24), (25, 'post_modified_month', c25), (26, 'post_modified_day', c26),
    (27, 'post_modified_day', c27)) AS t(p, c, v)
)
SELECT CAST(position AS INTEGER) AS position, column_name, CAST(metric AS DOUBLE) AS metric,
  CASE WHEN position <= 3 THEN coalesce(ok, false) ELSE (n = 0 OR ok) END AS passed
FROM r
