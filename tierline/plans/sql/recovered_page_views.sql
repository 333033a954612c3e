-- Lost page views whose address is named together with exactly one existing post.
WITH v AS (
  SELECT *, rtrim(lower(regexp_extract(uri, '^[^?#]*')), '/') AS path FROM statistics_pages
), o AS (
  SELECT path, min(p.id) AS post FROM v LEFT JOIN (SELECT DISTINCT "ID" AS id FROM posts) p ON v.id = p.id
  WHERE path <> '' GROUP BY path HAVING count(DISTINCT p.id) = 1 AND count(*) FILTER (v.id = 0) = 0
)
SELECT v.page_id, v.uri, v.date, v.count, v.id AS old_id, o.post AS "post_ID"
FROM v JOIN o USING (path) WHERE v.id IS NULL OR (v.id <> 0 AND v.id NOT IN (SELECT "ID" FROM posts WHERE "ID" IS NOT NULL))
