-- Distinct (post, term taxonomy) links whose post and term exist, with the cleaned term name.
WITH links AS (SELECT DISTINCT object_id, term_taxonomy_id FROM term_relationship),
ids AS (SELECT DISTINCT ID FROM posts WHERE ID IS NOT NULL),
t AS (SELECT DISTINCT ON (term_id) term_id, replace(name, '&amp;', '&') AS name, slug FROM terms)
SELECT l.object_id AS post_ID, x.taxonomy, l.term_taxonomy_id, x.term_id, t.name, t.slug
FROM links l JOIN ids ON l.object_id = ids.ID
JOIN term_taxonomy x ON l.term_taxonomy_id = x.term_taxonomy_id
JOIN t ON x.term_id = t.term_id
