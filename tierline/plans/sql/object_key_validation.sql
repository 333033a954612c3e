-- Staged verdict per distinct created event, checks on the text after the key's last '/'.
WITH e AS (
  SELECT event_id, key FROM (
    SELECT event_id, detail.object.key AS key,
      row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
    FROM object_events WHERE detail_type = 'Object Created') WHERE rn = 1
), c AS (
  SELECT event_id, key,
    lower(string_split(string_split(key, '/')[-1], '.')[-1]) = 'txt' AS k1,
    contains(string_split(key, '/')[-1], 'iTunes') AS k2,
    regexp_matches(string_split(key, '/')[-1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS k3
  FROM e
)
SELECT event_id, key, k1, k2, k3, coalesce(k1 AND k2 AND k3, false) AS valid,
  CASE WHEN NOT coalesce(k1, false) THEN 'K1' WHEN NOT coalesce(k2, false) THEN 'K2'
       WHEN NOT coalesce(k3, false) THEN 'K3' END AS failed_check,
  CASE WHEN NOT coalesce(k1 AND k2 AND k3, false) THEN 'ValidationFailed' END AS error,
  CASE WHEN NOT coalesce(k1 AND k2 AND k3, false) THEN 'File validation failed or returned error status' END AS cause
FROM c
