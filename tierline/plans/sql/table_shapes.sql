-- Row and top-level column counts of the nine tables.
SELECT 'posts' AS table_name, CAST(count(*) AS BIGINT) AS rows, 20 AS columns FROM posts
UNION ALL SELECT 'statistics_pages', count(*), 6 FROM statistics_pages
UNION ALL SELECT 'terms', count(*), 4 FROM terms
UNION ALL SELECT 'term_taxonomy', count(*), 5 FROM term_taxonomy
UNION ALL SELECT 'term_relationship', count(*), 3 FROM term_relationship
UNION ALL SELECT 'api_responses', count(*), 9 FROM api_responses
UNION ALL SELECT 'object_events', count(*), 6 FROM object_events
UNION ALL SELECT 'vehicle_lookups', count(*), 6 FROM vehicle_lookups
UNION ALL SELECT 'endpoint_lists', count(*), 4 FROM endpoint_lists
