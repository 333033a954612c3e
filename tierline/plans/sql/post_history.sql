-- Versions of every post: stretches of sightings with equal values, in the order of the fetches.
WITH d AS (
  SELECT *, string_split(url, '/') AS parts, min(requested_at) OVER (PARTITION BY run_id) AS run_start FROM api_responses
), f AS (
  SELECT *, json_extract(payload, '$[*]') AS elements FROM d
  WHERE regexp_extract(parts[-2], '^(?s)(.*)_', 1) = 'posts' AND status_code = 200 AND json_valid(payload) AND json_type(payload) = 'ARRAY'
), e AS (
  SELECT run_start, run_id, position, response_id, requested_at, unnest(elements) AS e, generate_subscripts(elements, 1) AS place
  FROM f WHERE list_bool_and([json_type(x) = 'OBJECT' for x in elements])
), t AS (
  SELECT TRY_CAST(json_extract_string(e, '$.ID') AS BIGINT) AS "ID", requested_at, json_extract_string(e, '$.post_date') AS post_date,
    json_extract_string(e, '$.post_title') AS post_title, json_extract_string(e, '$.post_status') AS post_status,
    json_extract_string(e, '$.post_modified') AS post_modified, TRY_CAST(json_extract_string(e, '$.post_parent') AS BIGINT) AS post_parent,
    json_extract_string(e, '$.post_type') AS post_type,
    row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(e, '$.ID') AS BIGINT) ORDER BY run_start, run_id, position, response_id, place) AS n
  FROM e
), c AS (
  SELECT *, CASE WHEN n = 1 OR struct_pack(a := post_date, b := post_title, c := post_status, d := post_modified, e := post_parent, f := post_type)
    IS DISTINCT FROM lag(struct_pack(a := post_date, b := post_title, c := post_status, d := post_modified, e := post_parent, f := post_type))
      OVER (PARTITION BY "ID" ORDER BY n) THEN 1 ELSE 0 END AS starts
  FROM t WHERE "ID" IS NOT NULL
), v AS (
  SELECT *, sum(starts) OVER (PARTITION BY "ID" ORDER BY n) AS version FROM c
), g AS (
  SELECT "ID", version, post_date, post_title, post_status, post_modified, post_parent, post_type,
    arg_min(requested_at, n) AS valid_from, count(*) AS sightings
  FROM v GROUP BY ALL
)
SELECT "ID", version::BIGINT AS version, post_date, post_title, post_status, post_modified, post_parent, post_type, valid_from,
  lead(valid_from) OVER (PARTITION BY "ID" ORDER BY version) AS valid_to, sightings
FROM g
