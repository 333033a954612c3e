-- Views by months since publication, for the posts published in each month.
WITH p AS (
  SELECT "ID" AS id, date_trunc('month', min(CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?')
    THEN TRY_CAST(post_date AS TIMESTAMP) END))::DATE AS cohort
  FROM posts WHERE starts_with(post_type, 'post') GROUP BY "ID"
), s AS (
  SELECT id, coalesce(count, 0) AS views, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?')
    THEN TRY_CAST(date AS TIMESTAMP) END AS day FROM statistics_pages
), a AS (
  SELECT cohort, ((year(day) - year(cohort)) * 12 + month(day) - month(cohort))::INT AS age, p.id, sum(views) AS views
  FROM s JOIN p USING (id) WHERE day IS NOT NULL AND cohort IS NOT NULL GROUP BY ALL
), g AS (
  SELECT cohort, age, count(*) FILTER (views > 0) AS read_posts, sum(views)::BIGINT AS views FROM a WHERE age >= 0 GROUP BY ALL
)
SELECT cohort, age, (SELECT count(*) FROM p WHERE p.cohort = g.cohort) AS posts, read_posts, views,
  CASE WHEN sum(views) OVER (PARTITION BY cohort) > 0
    THEN sum(views) OVER (PARTITION BY cohort ORDER BY age)::DOUBLE / sum(views) OVER (PARTITION BY cohort) END AS share_so_far
FROM g
