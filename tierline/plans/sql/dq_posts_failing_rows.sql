-- Silver posts rows breaking a row-level rule (positions 5-27), with the positions.
WITH s AS (
  SELECT *,
    CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(post_date, 1, 4) <> '0000' THEN TRY_CAST(post_date AS TIMESTAMP) END AS dt,
    CASE WHEN regexp_full_match(post_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(post_modified, 1, 4) <> '0000' THEN TRY_CAST(post_modified AS TIMESTAMP) END AS mt
  FROM posts
), f AS (
  SELECT ID, post_type, post_date, post_modified, list_filter([
    CASE WHEN post_date IS NULL THEN 5 END, CASE WHEN post_title IS NULL THEN 6 END,
    CASE WHEN post_status IS NULL THEN 7 END, CASE WHEN post_modified IS NULL THEN 8 END,
    CASE WHEN post_parent IS NULL THEN 9 END, CASE WHEN coalesce(post_parent >= 0, false) THEN NULL ELSE 10 END,
    CASE WHEN post_type IS NULL THEN 11 END, CASE WHEN dt IS NULL THEN 12 END,
    CASE WHEN coalesce(dt <= TIMESTAMP '2026-01-01 00:00:00', false) THEN NULL ELSE 13 END,
    CASE WHEN dt IS NULL THEN 14 END, CASE WHEN coalesce(year(dt) >= 2021, false) THEN NULL ELSE 15 END,
    CASE WHEN dt IS NULL THEN 16 END, CASE WHEN coalesce(month(dt) > 0 AND month(dt) < 13, false) THEN NULL ELSE 17 END,
    CASE WHEN dt IS NULL THEN 18 END, CASE WHEN coalesce(day(dt) > 0 AND day(dt) < 32, false) THEN NULL ELSE 19 END,
    CASE WHEN mt IS NULL THEN 20 END,
    CASE WHEN coalesce(mt <= TIMESTAMP '2026-01-01 00:00:00', false) THEN NULL ELSE 21 END,
    CASE WHEN mt IS NULL THEN 22 END, CASE WHEN coalesce(year(mt) >= 2021, false) THEN NULL ELSE 23 END,
    CASE WHEN mt IS NULL THEN 24 END, CASE WHEN coalesce(month(mt) > 0 AND month(mt) < 13, false) THEN NULL ELSE 25 END,
    CASE WHEN mt IS NULL THEN 26 END, CASE WHEN coalesce(day(mt) > 0 AND day(mt) < 32, false) THEN NULL ELSE 27 END
  ]::INTEGER[], lambda x: x IS NOT NULL) AS failed_positions
  FROM s
)
SELECT * FROM f WHERE len(failed_positions) > 0
