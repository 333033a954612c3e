-- Parse report of the posts date columns: one row per (column, distinct raw value).
WITH v AS (
  SELECT 'post_date' AS column_name, post_date AS value FROM posts
  UNION ALL
  SELECT 'post_modified', post_modified FROM posts
), c AS (
  SELECT column_name, value, count(*) AS rows FROM v GROUP BY column_name, value
), p AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                  AND substr(value, 1, 4) <> '0000' THEN TRY_CAST(value AS TIMESTAMP) END AS parsed
  FROM c
)
SELECT column_name, value, parsed,
  CASE WHEN value IS NULL OR value = '' THEN 'null' WHEN parsed IS NOT NULL THEN 'ok' ELSE 'error' END AS outcome,
  CAST(rows AS BIGINT) AS rows
FROM p
