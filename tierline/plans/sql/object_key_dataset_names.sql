-- Dataset name of each distinct object path: last segment cut before its last dot.
WITH k AS (
  SELECT DISTINCT detail.object.key AS key FROM object_events WHERE detail.object.key IS NOT NULL
), n AS (
  SELECT key, string_split(key, '/')[-1] AS base FROM k
), m AS (
  SELECT key, CASE WHEN strpos(base, '.') > 0 THEN regexp_extract(base, '^(?s)(.*)\.', 1)
                   ELSE substr(base, 1, greatest(length(base) - 1, 0)) END AS name FROM n
)
SELECT key, name, regexp_full_match(name, '\s*') AS blank FROM m
