-- Gold post statistics: page views joined to posts whose type begins with 'post'.
-- Timestamps parse leniently: only yyyy-MM-dd[( |T)HH:mm:ss[.f]] naming a real
-- calendar value parses; everything else is NULL.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(post_date, 1, 4) <> '0000'
         THEN TRY_CAST(post_date AS TIMESTAMP) END AS post_date_todate
  FROM posts
), s AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(date, 1, 4) <> '0000'
         THEN TRY_CAST(date AS TIMESTAMP) END AS date_todate
  FROM statistics_pages
)
SELECT p.ID AS post_ID, p.post_title, p.post_status, p.post_parent, p.post_type,
       p.post_date_todate AS post_date,
       CAST(year(p.post_date_todate) AS BIGINT) AS post_date_year,
       CAST(month(p.post_date_todate) AS BIGINT) AS post_date_month,
       CAST(day(p.post_date_todate) AS BIGINT) AS post_date_day,
       s.page_id AS statistics_id, s.date_todate AS statistics_date, s.count AS statistics_count,
       CAST(year(s.date_todate) AS BIGINT) AS statistics_date_year,
       CAST(month(s.date_todate) AS BIGINT) AS statistics_date_month,
       CAST(day(s.date_todate) AS BIGINT) AS statistics_date_day
FROM p JOIN s ON p.ID = s.id
WHERE starts_with(p.post_type, 'post')
