-- Primary-key check of each table's first column.
WITH k AS (
  SELECT 'posts' AS table_name, 'ID' AS column_name, count(*) AS rows, count(*) - count(ID) AS nulls, count(DISTINCT ID) AS d FROM posts
  UNION ALL SELECT 'statistics_pages', 'page_id', count(*), count(*) - count(page_id), count(DISTINCT page_id) FROM statistics_pages
  UNION ALL SELECT 'terms', 'term_id', count(*), count(*) - count(term_id), count(DISTINCT term_id) FROM terms
  UNION ALL SELECT 'term_taxonomy', 'term_taxonomy_id', count(*), count(*) - count(term_taxonomy_id), count(DISTINCT term_taxonomy_id) FROM term_taxonomy
  UNION ALL SELECT 'term_relationship', 'object_id', count(*), count(*) - count(object_id), count(DISTINCT object_id) FROM term_relationship
  UNION ALL SELECT 'api_responses', 'response_id', count(*), count(*) - count(response_id), count(DISTINCT response_id) FROM api_responses
  UNION ALL SELECT 'object_events', 'event_id', count(*), count(*) - count(event_id), count(DISTINCT event_id) FROM object_events
  UNION ALL SELECT 'vehicle_lookups', 'lookup_id', count(*), count(*) - count(lookup_id), count(DISTINCT lookup_id) FROM vehicle_lookups
  UNION ALL SELECT 'endpoint_lists', 'list_id', count(*), count(*) - count(list_id), count(DISTINCT list_id) FROM endpoint_lists
)
SELECT table_name, column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
  CAST(d AS BIGINT) AS distinct_values, nulls = 0 AND d = rows AS passed
FROM k
