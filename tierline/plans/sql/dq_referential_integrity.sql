-- Share of child rows whose id is a parent key, per id reference.
WITH r AS (
  SELECT 'statistics_pages.id' AS child, 'posts.ID' AS parent, count(*) AS rows,
         count(*) FILTER (WHERE id IN (SELECT ID FROM posts WHERE ID IS NOT NULL)) AS matched FROM statistics_pages
  UNION ALL
  SELECT 'term_relationship.object_id', 'posts.ID', count(*),
         count(*) FILTER (WHERE object_id IN (SELECT ID FROM posts WHERE ID IS NOT NULL)) FROM term_relationship
  UNION ALL
  SELECT 'term_relationship.term_taxonomy_id', 'term_taxonomy.term_taxonomy_id', count(*),
         count(*) FILTER (WHERE term_taxonomy_id IN (SELECT term_taxonomy_id FROM term_taxonomy WHERE term_taxonomy_id IS NOT NULL)) FROM term_relationship
  UNION ALL
  SELECT 'term_taxonomy.term_id', 'terms.term_id', count(*),
         count(*) FILTER (WHERE term_id IN (SELECT term_id FROM terms WHERE term_id IS NOT NULL)) FROM term_taxonomy
)
SELECT child, parent, CAST(rows AS BIGINT) AS rows, CAST(matched AS BIGINT) AS matched,
  CASE WHEN rows = 0 THEN NULL ELSE matched::DOUBLE / rows END AS ratio,
  coalesce(CASE WHEN rows = 0 THEN NULL ELSE matched::DOUBLE / rows END >= 0.9, false) AS passed
FROM r
