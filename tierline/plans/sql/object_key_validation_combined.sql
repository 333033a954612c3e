-- One boolean verdict per distinct created event.
WITH e AS (
  SELECT event_id, key FROM (
    SELECT event_id, detail.object.key AS key,
      row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
    FROM object_events WHERE detail_type = 'Object Created') WHERE rn = 1
)
SELECT event_id, key, coalesce(
    lower(string_split(string_split(key, '/')[-1], '.')[-1]) = 'txt'
    AND contains(string_split(key, '/')[-1], 'iTunes')
    AND regexp_matches(string_split(key, '/')[-1], '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS valid
FROM e
