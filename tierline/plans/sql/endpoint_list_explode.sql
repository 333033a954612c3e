-- One row per endpoint of each list (split on ',' without trimming), with position and dataset.
WITH l AS (
  SELECT list_id, source, string_split(endpoints, ',') AS parts FROM endpoint_lists
  WHERE endpoints IS NOT NULL AND len(list_filter(string_split(endpoints, ','), lambda x: x <> '')) > 0
), e AS (
  SELECT list_id, source, unnest(generate_series(0, len(parts) - 1)) AS position, parts FROM l
), u AS (
  SELECT list_id, source, CAST(position AS INTEGER) AS position, parts[position + 1] AS url FROM e
), p AS (
  SELECT *, string_split(url, '/') AS bits FROM u
)
SELECT list_id, source, position, url,
  CASE WHEN len(bits) < 2 THEN ''
       WHEN strpos(bits[-2], '_') > 0 THEN regexp_extract(bits[-2], '^(?s)(.*)_', 1)
       ELSE substr(bits[-2], 1, greatest(length(bits[-2]) - 1, 0)) END AS dataset
FROM p
