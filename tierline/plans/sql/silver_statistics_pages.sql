-- Silver page views: the view date parsed (lenient) and split into year, month, day.
WITH s AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
          AND substr(date, 1, 4) <> '0000' THEN TRY_CAST(date AS TIMESTAMP) END AS t
  FROM statistics_pages
)
SELECT page_id, uri, type, date, count, id, t AS date_todate,
  CAST(year(t) AS BIGINT) AS date_year, CAST(month(t) AS BIGINT) AS date_month,
  CAST(day(t) AS BIGINT) AS date_day
FROM s
