-- Posts ranked by views in each month, down to rank 10, with their rank in the month before.
WITH s AS (
  SELECT id, count,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(date, 1, 4) <> '0000'
         THEN TRY_CAST(date AS TIMESTAMP) END AS day
  FROM statistics_pages
),
p AS (SELECT ID, min(post_title) AS title FROM posts WHERE starts_with(post_type, 'post') GROUP BY ID),
m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS first_day, s.id, p.title, CAST(sum(coalesce(count, 0)) AS BIGINT) AS views
  FROM s JOIN p ON s.id = p.ID WHERE day IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, rank() OVER (PARTITION BY first_day ORDER BY views DESC) AS place, sum(views) OVER (PARTITION BY first_day) AS total
  FROM m
)
SELECT year(r.first_day) AS year, month(r.first_day) AS month, r.place AS rank, r.id AS post_ID, r.title AS post_title, r.views,
  CASE WHEN r.total <> 0 THEN CAST(r.views AS DOUBLE) / CAST(r.total AS DOUBLE) END AS share, b.place AS previous_rank
FROM r LEFT JOIN r b ON b.id = r.id AND b.first_day + INTERVAL 1 MONTH = r.first_day
WHERE r.place <= 10
