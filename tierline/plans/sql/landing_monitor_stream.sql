-- Created objects per bucket and day of the event, judged by each event's earliest delivery.
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM object_events WHERE detail_type = 'Object Created'
), c AS (
  SELECT detail.bucket.name AS bucket, event_time::DATE AS day, detail.object.size AS size, ingested_at::DATE > event_time::DATE AS late,
    coalesce(lower(string_split(string_split(detail.object.key, '/')[-1], '.')[-1]) = 'txt'
      AND contains(string_split(detail.object.key, '/')[-1], 'iTunes')
      AND regexp_matches(string_split(detail.object.key, '/')[-1], '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS valid
  FROM e WHERE rn = 1
)
SELECT bucket, day, count(*) AS created, count(*) FILTER (valid) AS accepted, count(*) FILTER (NOT valid) AS rejected,
  coalesce(sum(size) FILTER (valid), 0)::BIGINT AS accepted_bytes, count(*) FILTER (late) AS late
FROM c GROUP BY bucket, day
