-- Silver page-view rows breaking a row-level rule (positions 5-20), orphans included.
WITH s AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(date, 1, 4) <> '0000' THEN TRY_CAST(date AS TIMESTAMP) END AS t,
    coalesce(id IN (SELECT ID FROM posts WHERE ID IS NOT NULL), false) AS hit
  FROM statistics_pages
), f AS (
  SELECT page_id, id, date, count, list_filter([
    CASE WHEN uri IS NULL THEN 5 END, CASE WHEN type IS NULL THEN 6 END, CASE WHEN date IS NULL THEN 7 END,
    CASE WHEN coalesce(t <= TIMESTAMP '2026-01-01 00:00:00', false) THEN NULL ELSE 8 END,
    CASE WHEN count IS NULL THEN 9 END, CASE WHEN coalesce(count > 0 AND count < 1000, false) THEN NULL ELSE 10 END,
    CASE WHEN id IS NULL THEN 11 END, CASE WHEN hit THEN NULL ELSE 12 END, CASE WHEN t IS NULL THEN 13 END,
    CASE WHEN coalesce(t <= TIMESTAMP '2026-01-01 00:00:00', false) THEN NULL ELSE 14 END,
    CASE WHEN t IS NULL THEN 15 END, CASE WHEN coalesce(year(t) >= 2021, false) THEN NULL ELSE 16 END,
    CASE WHEN t IS NULL THEN 17 END, CASE WHEN coalesce(month(t) > 0 AND month(t) < 13, false) THEN NULL ELSE 18 END,
    CASE WHEN t IS NULL THEN 19 END, CASE WHEN coalesce(day(t) > 0 AND day(t) < 32, false) THEN NULL ELSE 20 END
  ]::INTEGER[], lambda x: x IS NOT NULL) AS failed_positions
  FROM s
)
SELECT * FROM f WHERE len(failed_positions) > 0
