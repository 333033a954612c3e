-- NULL count of every top-level column of the nine tables.
WITH n AS (
  SELECT 'posts' AS table_name, 'ID' AS column_name, count(*) AS rows, count(*) - count("ID") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_date' AS column_name, count(*) AS rows, count(*) - count("post_date") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_date_gmt' AS column_name, count(*) AS rows, count(*) - count("post_date_gmt") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_title' AS column_name, count(*) AS rows, count(*) - count("post_title") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_excerpt' AS column_name, count(*) AS rows, count(*) - count("post_excerpt") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_status' AS column_name, count(*) AS rows, count(*) - count("post_status") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'comment_status' AS column_name, count(*) AS rows, count(*) - count("comment_status") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'ping_status' AS column_name, count(*) AS rows, count(*) - count("ping_status") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_name' AS column_name, count(*) AS rows, count(*) - count("post_name") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'to_ping' AS column_name, count(*) AS rows, count(*) - count("to_ping") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'pinged' AS column_name, count(*) AS rows, count(*) - count("pinged") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_modified' AS column_name, count(*) AS rows, count(*) - count("post_modified") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_modified_gmt' AS column_name, count(*) AS rows, count(*) - count("post_modified_gmt") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_content_filtered' AS column_name, count(*) AS rows, count(*) - count("post_content_filtered") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_parent' AS column_name, count(*) AS rows, count(*) - count("post_parent") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'guid' AS column_name, count(*) AS rows, count(*) - count("guid") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'menu_order' AS column_name, count(*) AS rows, count(*) - count("menu_order") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_type' AS column_name, count(*) AS rows, count(*) - count("post_type") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'post_mime_type' AS column_name, count(*) AS rows, count(*) - count("post_mime_type") AS nulls FROM posts
  UNION ALL SELECT 'posts' AS table_name, 'comment_count' AS column_name, count(*) AS rows, count(*) - count("comment_count") AS nulls FROM posts
  UNION ALL SELECT 'statistics_pages' AS table_name, 'page_id' AS column_name, count(*) AS rows, count(*) - count("page_id") AS nulls FROM statistics_pages
  UNION ALL SELECT 'statistics_pages' AS table_name, 'uri' AS column_name, count(*) AS rows, count(*) - count("uri") AS nulls FROM statistics_pages
  UNION ALL SELECT 'statistics_pages' AS table_name, 'type' AS column_name, count(*) AS rows, count(*) - count("type") AS nulls FROM statistics_pages
  UNION ALL SELECT 'statistics_pages' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) - count("date") AS nulls FROM statistics_pages
  UNION ALL SELECT 'statistics_pages' AS table_name, 'count' AS column_name, count(*) AS rows, count(*) - count("count") AS nulls FROM statistics_pages
  UNION ALL SELECT 'statistics_pages' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count("id") AS nulls FROM statistics_pages
  UNION ALL SELECT 'terms' AS table_name, 'term_id' AS column_name, count(*) AS rows, count(*) - count("term_id") AS nulls FROM terms
  UNION ALL SELECT 'terms' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count("name") AS nulls FROM terms
  UNION ALL SELECT 'terms' AS table_name, 'slug' AS column_name, count(*) AS rows, count(*) - count("slug") AS nulls FROM terms
  UNION ALL SELECT 'terms' AS table_name, 'term_group' AS column_name, count(*) AS rows, count(*) - count("term_group") AS nulls FROM terms
  UNION ALL SELECT 'term_taxonomy' AS table_name, 'term_taxonomy_id' AS column_name, count(*) AS rows, count(*) - count("term_taxonomy_id") AS nulls FROM term_taxonomy
  UNION ALL SELECT 'term_taxonomy' AS table_name, 'term_id' AS column_name, count(*) AS rows, count(*) - count("term_id") AS nulls FROM term_taxonomy
  UNION ALL SELECT 'term_taxonomy' AS table_name, 'taxonomy' AS column_name, count(*) AS rows, count(*) - count("taxonomy") AS nulls FROM term_taxonomy
  UNION ALL SELECT 'term_taxonomy' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) - count("description") AS nulls FROM term_taxonomy
  UNION ALL SELECT 'term_taxonomy' AS table_name, 'parent' AS column_name, count(*) AS rows, count(*) - count("parent") AS nulls FROM term_taxonomy
  UNION ALL SELECT 'term_relationship' AS table_name, 'object_id' AS column_name, count(*) AS rows, count(*) - count("object_id") AS nulls FROM term_relationship
  UNION ALL SELECT 'term_relationship' AS table_name, 'term_taxonomy_id' AS column_name, count(*) AS rows, count(*) - count("term_taxonomy_id") AS nulls FROM term_relationship
  UNION ALL SELECT 'term_relationship' AS table_name, 'term_order' AS column_name, count(*) AS rows, count(*) - count("term_order") AS nulls FROM term_relationship
  UNION ALL SELECT 'api_responses' AS table_name, 'response_id' AS column_name, count(*) AS rows, count(*) - count("response_id") AS nulls FROM api_responses
  UNION ALL SELECT 'api_responses' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) - count("run_id") AS nulls FROM api_responses
  UNION ALL SELECT 'api_responses' AS table_name, 'position' AS column_name, count(*) AS rows, count(*) - count("position") AS nulls FROM api_responses
  UNION ALL SELECT 'api_responses' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) - count("url") AS nulls FROM api_responses
  UNION ALL SELECT 'api_responses' AS table_name, 'requested_at' AS column_name, count(*) AS rows, count(*) - count("requested_at") AS nulls FROM api_responses
  UNION ALL SELECT 'api_responses' AS table_name, 'status_code' AS column_name, count(*) AS rows, count(*) - count("status_code") AS nulls FROM api_responses
  UNION ALL SELECT 'api_responses' AS table_name, 'elapsed_ms' AS column_name, count(*) AS rows, count(*) - count("elapsed_ms") AS nulls FROM api_responses
  UNION ALL SELECT 'api_responses' AS table_name, 'payload' AS column_name, count(*) AS rows, count(*) - count("payload") AS nulls FROM api_responses
  UNION ALL SELECT 'api_responses' AS table_name, 'error' AS column_name, count(*) AS rows, count(*) - count("error") AS nulls FROM api_responses
  UNION ALL SELECT 'object_events' AS table_name, 'event_id' AS column_name, count(*) AS rows, count(*) - count("event_id") AS nulls FROM object_events
  UNION ALL SELECT 'object_events' AS table_name, 'event_time' AS column_name, count(*) AS rows, count(*) - count("event_time") AS nulls FROM object_events
  UNION ALL SELECT 'object_events' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) - count("ingested_at") AS nulls FROM object_events
  UNION ALL SELECT 'object_events' AS table_name, 'source' AS column_name, count(*) AS rows, count(*) - count("source") AS nulls FROM object_events
  UNION ALL SELECT 'object_events' AS table_name, 'detail_type' AS column_name, count(*) AS rows, count(*) - count("detail_type") AS nulls FROM object_events
  UNION ALL SELECT 'object_events' AS table_name, 'detail' AS column_name, count(*) AS rows, count(*) - count("detail") AS nulls FROM object_events
  UNION ALL SELECT 'vehicle_lookups' AS table_name, 'lookup_id' AS column_name, count(*) AS rows, count(*) - count("lookup_id") AS nulls FROM vehicle_lookups
  UNION ALL SELECT 'vehicle_lookups' AS table_name, 'registration' AS column_name, count(*) AS rows, count(*) - count("registration") AS nulls FROM vehicle_lookups
  UNION ALL SELECT 'vehicle_lookups' AS table_name, 'requested_at' AS column_name, count(*) AS rows, count(*) - count("requested_at") AS nulls FROM vehicle_lookups
  UNION ALL SELECT 'vehicle_lookups' AS table_name, 'attempt' AS column_name, count(*) AS rows, count(*) - count("attempt") AS nulls FROM vehicle_lookups
  UNION ALL SELECT 'vehicle_lookups' AS table_name, 'function_error' AS column_name, count(*) AS rows, count(*) - count("function_error") AS nulls FROM vehicle_lookups
  UNION ALL SELECT 'vehicle_lookups' AS table_name, 'payload' AS column_name, count(*) AS rows, count(*) - count("payload") AS nulls FROM vehicle_lookups
  UNION ALL SELECT 'endpoint_lists' AS table_name, 'list_id' AS column_name, count(*) AS rows, count(*) - count("list_id") AS nulls FROM endpoint_lists
  UNION ALL SELECT 'endpoint_lists' AS table_name, 'source' AS column_name, count(*) AS rows, count(*) - count("source") AS nulls FROM endpoint_lists
  UNION ALL SELECT 'endpoint_lists' AS table_name, 'endpoints' AS column_name, count(*) AS rows, count(*) - count("endpoints") AS nulls FROM endpoint_lists
  UNION ALL SELECT 'endpoint_lists' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) - count("updated_at") AS nulls FROM endpoint_lists
)
SELECT table_name, column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, nulls = 0 AS complete FROM n
