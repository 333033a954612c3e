-- Posts and views of each category and of all below it; UNION ends the recursion in loops.
WITH RECURSIVE c AS (SELECT * FROM term_taxonomy WHERE taxonomy = 'category'),
tree(above, below) AS (
  SELECT term_id, term_id FROM c
  UNION
  SELECT tree.above, c.term_id FROM tree JOIN c ON c.parent = tree.below
),
filed AS (SELECT DISTINCT c.term_id, object_id FROM term_relationship JOIN c USING (term_taxonomy_id)),
v AS (SELECT id, sum(count) AS views FROM statistics_pages GROUP BY id),
under AS (SELECT DISTINCT above, object_id FROM tree JOIN filed ON filed.term_id = tree.below)
SELECT k.term_id, (SELECT min(replace(name, '&amp;', '&')) FROM terms t WHERE t.term_id = k.term_id) AS name,
  (SELECT count(*) FROM under u WHERE u.above = k.term_id) AS posts,
  CAST(coalesce((SELECT sum(views) FROM filed f JOIN v ON v.id = f.object_id WHERE f.term_id = k.term_id), 0) AS BIGINT) AS own_views,
  CAST(coalesce((SELECT sum(views) FROM under u JOIN v ON v.id = u.object_id WHERE u.above = k.term_id), 0) AS BIGINT) AS total_views
FROM (SELECT DISTINCT term_id FROM c) k
