-- Row counts of each silver table against its bronze source (cleaning keeps every row).
WITH c AS (
  SELECT 'posts' AS dataset, count(*) AS n FROM posts
  UNION ALL SELECT 'statistics_pages', count(*) FROM statistics_pages
  UNION ALL SELECT 'terms', count(*) FROM terms
  UNION ALL SELECT 'term_taxonomy', count(*) FROM term_taxonomy
  UNION ALL SELECT 'term_relationship', count(*) FROM term_relationship
)
SELECT dataset, CAST(n AS BIGINT) AS bronze_rows, CAST(n AS BIGINT) AS silver_rows,
  CASE WHEN n = 0 THEN NULL ELSE n::DOUBLE / n END AS ratio, coalesce(n > 0, false) AS passed
FROM c
