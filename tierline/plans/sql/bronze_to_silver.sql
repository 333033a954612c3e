-- Strict cleaning report of the five bronze tables.
WITH pat AS (SELECT '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?' AS re),
bad AS (
  SELECT 'posts' AS dataset, count(*) AS rows_in,
    count(*) FILTER (WHERE (post_date <> '' AND NOT (regexp_full_match(post_date, (SELECT re FROM pat)) AND substr(post_date,1,4) <> '0000' AND TRY_CAST(post_date AS TIMESTAMP) IS NOT NULL))
                        OR (post_modified <> '' AND NOT (regexp_full_match(post_modified, (SELECT re FROM pat)) AND substr(post_modified,1,4) <> '0000' AND TRY_CAST(post_modified AS TIMESTAMP) IS NOT NULL))) AS bad,
    15 AS cols FROM posts
  UNION ALL
  SELECT 'statistics_pages', count(*),
    count(*) FILTER (WHERE date <> '' AND NOT (regexp_full_match(date, (SELECT re FROM pat)) AND substr(date,1,4) <> '0000' AND TRY_CAST(date AS TIMESTAMP) IS NOT NULL)),
    10 FROM statistics_pages
  UNION ALL SELECT 'terms', count(*), 0, 3 FROM terms
  UNION ALL SELECT 'term_taxonomy', count(*), 0, 3 FROM term_taxonomy
  UNION ALL SELECT 'term_relationship', count(*), 0, 2 FROM term_relationship
), r AS (
  SELECT *, CASE WHEN rows_in = 0 THEN 'empty' WHEN bad > 0 THEN 'bad_timestamp' END AS reason FROM bad
)
SELECT dataset, CAST(rows_in AS BIGINT) AS rows_in,
  CAST(CASE WHEN reason IS NULL THEN rows_in END AS BIGINT) AS rows_out,
  CAST(CASE WHEN reason IS NULL THEN cols END AS INTEGER) AS columns_out,
  reason IS NULL AS ok, reason
FROM r
