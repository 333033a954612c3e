-- What each day's successful lookups changed in the store, one row per day that had any.
WITH s AS (
  SELECT lookup_id, requested_at, payload::JSON AS j FROM vehicle_lookups
  WHERE function_error IS NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.statusCode') IN ('BIGINT', 'UBIGINT')
    AND json_extract(payload, '$.statusCode')::BIGINT = 200
    AND json_type(payload, '$.body') = 'OBJECT'
    AND coalesce(json_type(payload, '$.body.registrationNumber'), 'NULL') <> 'NULL'
), f AS (
  SELECT json_extract_string(j, '$.body.registrationNumber') AS registration,
    json_extract_string(j, '$.body.make') AS make,
    CASE WHEN json_type(j, '$.body.yearOfManufacture') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.body.yearOfManufacture')::BIGINT
         WHEN json_type(j, '$.body.yearOfManufacture') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.body.yearOfManufacture'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.body.yearOfManufacture') AS BIGINT) END AS year_of_manufacture,
    CASE WHEN json_type(j, '$.body.engineCapacity') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.body.engineCapacity')::BIGINT
         WHEN json_type(j, '$.body.engineCapacity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.body.engineCapacity'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.body.engineCapacity') AS BIGINT) END AS engine_capacity,
    CASE WHEN json_type(j, '$.body.co2Emissions') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.body.co2Emissions')::BIGINT
         WHEN json_type(j, '$.body.co2Emissions') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.body.co2Emissions'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.body.co2Emissions') AS BIGINT) END AS co2_emissions,
    json_extract_string(j, '$.body.fuelType') AS fuel_type,
    CASE WHEN json_type(j, '$.body.markedForExport') = 'BOOLEAN' THEN json_extract(j, '$.body.markedForExport')::BOOLEAN END AS marked_for_export,
    json_extract_string(j, '$.body.colour') AS colour,
    lookup_id, requested_at
  FROM s
), d AS (
  SELECT *, requested_at::DATE AS day, row_number() OVER (PARTITION BY registration, requested_at::DATE ORDER BY requested_at DESC, lookup_id DESC) AS rn FROM f
), v AS (
  SELECT *, dense_rank() OVER (ORDER BY day) AS version,
    struct_pack(a := make, b := year_of_manufacture, c := engine_capacity, d := co2_emissions, e := fuel_type, f := marked_for_export, g := colour) AS record
  FROM d WHERE rn = 1
), c AS (
  SELECT version, day, record, lag(record) OVER w AS old, row_number() OVER w = 1 AS new FROM v WINDOW w AS (PARTITION BY registration ORDER BY day)
), g AS (
  SELECT version, day, count(*) FILTER (new) AS inserted, count(*) FILTER (NOT new AND record IS DISTINCT FROM old) AS changed,
    count(*) FILTER (NOT new AND record IS NOT DISTINCT FROM old) AS confirmed
  FROM c GROUP BY ALL
)
SELECT version, day, inserted, changed, confirmed, sum(inserted) OVER (ORDER BY version)::BIGINT AS records FROM g
