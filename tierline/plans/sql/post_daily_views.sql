-- Page views rolled up per post and view day; a repeated post row counts once.
WITH s AS (
  SELECT id, count,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(date, 1, 4) <> '0000'
         THEN TRY_CAST(date AS TIMESTAMP) END AS view_date
  FROM statistics_pages
)
SELECT id AS post_ID, view_date, CAST(sum(count) AS BIGINT) AS views, CAST(count(*) AS BIGINT) AS rows
FROM s WHERE id IN (SELECT ID FROM posts WHERE starts_with(post_type, 'post'))
GROUP BY id, view_date
