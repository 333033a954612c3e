-- Silver posts: seven kept columns, then both dates parsed (lenient) and split.
WITH p AS (
  SELECT ID, post_date, post_title, post_status, post_modified, post_parent, post_type,
    CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(post_date, 1, 4) <> '0000' THEN TRY_CAST(post_date AS TIMESTAMP) END AS d,
    CASE WHEN regexp_full_match(post_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(post_modified, 1, 4) <> '0000' THEN TRY_CAST(post_modified AS TIMESTAMP) END AS m
  FROM posts
)
SELECT ID, post_date, post_title, post_status, post_modified, post_parent, post_type,
  d AS post_date_todate, CAST(year(d) AS BIGINT) AS post_date_year,
  CAST(month(d) AS BIGINT) AS post_date_month, CAST(day(d) AS BIGINT) AS post_date_day,
  m AS post_modified_todate, CAST(year(m) AS BIGINT) AS post_modified_year,
  CAST(month(m) AS BIGINT) AS post_modified_month, CAST(day(m) AS BIGINT) AS post_modified_day
FROM p
