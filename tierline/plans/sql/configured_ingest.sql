-- One row per endpoint list: its requests, answered by the latest recorded fetch of each URL.
WITH l AS (
  SELECT list_id, source, 'data_' || source || '_raw' AS job, string_split(endpoints, ',') AS elements,
    coalesce(list_bool_and([x = '' for x in string_split(endpoints, ',')]), true) AS stopped
  FROM endpoint_lists
), e AS (
  SELECT list_id, unnest(elements) AS url FROM l WHERE NOT stopped
), a AS (
  SELECT url, arg_max(status_code, (requested_at, response_id)) AS status_code,
    arg_max(coalesce(payload, ''), (requested_at, response_id)) AS payload,
    arg_max(coalesce(status_code, -1), (requested_at, response_id)) AS status
  FROM api_responses GROUP BY url
), c AS (
  SELECT e.list_id, count(*) AS seen, count(*) FILTER (
    len(string_split(e.url, '/')) >= 2
    AND NOT regexp_full_match(CASE WHEN strpos(string_split(e.url, '/')[-2], '_') > 0 THEN regexp_extract(string_split(e.url, '/')[-2], '^(?s)(.*)_', 1)
      ELSE substr(string_split(e.url, '/')[-2], 1, greatest(length(string_split(e.url, '/')[-2]) - 1, 0)) END, '\s*')
    AND a.status = 200 AND json_valid(a.payload) AND NOT regexp_full_match(a.payload, '\s*(\[\s*\]|\{\s*\}|null|false|""|-?0([.]0+)?)\s*')) AS succeeded
  FROM e LEFT JOIN a ON a.url = ltrim(e.url, ' ') GROUP BY e.list_id
)
SELECT l.list_id, l.source, l.job, l.stopped, coalesce(seen, 0) AS seen, coalesce(succeeded, 0) AS succeeded,
  coalesce(seen - succeeded, 0) AS failed,
  CASE WHEN l.stopped THEN job || ': Failed' WHEN seen > succeeded THEN job || ': Ran With Failures' END AS alert_subject,
  CASE WHEN l.stopped THEN job || ': No API endpoints returned.'
       WHEN seen > succeeded THEN job || ' ran with ' || (seen - succeeded) || ' errors.  Please check logs.' END AS alert_message
FROM l LEFT JOIN c USING (list_id)
