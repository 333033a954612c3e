-- Present objects whose key passes all three checks, with the dataset name from the path.
WITH e AS (
  SELECT detail.bucket.name AS bucket, detail.object.key AS key, detail.object.size AS size,
    event_time, detail_type, string_split(detail.object.key, '/')[-1] AS base,
    row_number() OVER (PARTITION BY detail.bucket.name, detail.object.key
                       ORDER BY event_time DESC, detail.object.sequencer DESC NULLS LAST, ingested_at) AS rn
  FROM object_events WHERE detail IS NOT NULL AND detail.object.key IS NOT NULL
)
SELECT bucket, key,
  CASE WHEN strpos(base, '.') > 0 THEN regexp_extract(base, '^(?s)(.*)\.', 1)
       ELSE substr(base, 1, greatest(length(base) - 1, 0)) END AS name,
  size, event_time AS last_modified
FROM e
WHERE rn = 1 AND detail_type = 'Object Created'
  AND lower(string_split(base, '.')[-1]) = 'txt' AND contains(base, 'iTunes')
  AND regexp_matches(base, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
