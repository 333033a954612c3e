-- Objects present under 'landing/itunes/' ending in 'txt', from the latest event per (bucket, key).
WITH e AS (
  SELECT detail.bucket.name AS bucket, detail.object.key AS key, detail.object.size AS size,
    event_time, detail_type,
    row_number() OVER (PARTITION BY detail.bucket.name, detail.object.key
                       ORDER BY event_time DESC, detail.object.sequencer DESC NULLS LAST, ingested_at) AS rn
  FROM object_events WHERE detail IS NOT NULL AND detail.object.key IS NOT NULL
)
SELECT bucket, key, size, event_time AS last_modified FROM e
WHERE rn = 1 AND detail_type = 'Object Created'
  AND starts_with(key, 'landing/itunes/') AND suffix(key, 'txt')
