-- Typed item of each stored vehicle record; NULL attributes are left out.
WITH st AS (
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
)
SELECT registration, make, year_of_manufacture, engine_capacity, co2_emissions, fuel_type,
  marked_for_export, colour, lookup_id, requested_at
FROM (SELECT *, row_number() OVER (PARTITION BY registration ORDER BY requested_at DESC, lookup_id DESC) AS rn FROM f)
WHERE rn = 1
)
SELECT registration, CAST(json_merge_patch('{}', json_object(
  'make', CASE WHEN make IS NOT NULL THEN json_object('S', make) END,
  'yearOfManufacture', CASE WHEN year_of_manufacture IS NOT NULL THEN json_object('N', year_of_manufacture::VARCHAR) END,
  'engineCapacity', CASE WHEN engine_capacity IS NOT NULL THEN json_object('N', engine_capacity::VARCHAR) END,
  'co2Emissions', CASE WHEN co2_emissions IS NOT NULL THEN json_object('N', co2_emissions::VARCHAR) END,
  'fuelType', CASE WHEN fuel_type IS NOT NULL THEN json_object('S', fuel_type) END,
  'markedForExport', CASE WHEN marked_for_export IS NOT NULL THEN json_object('BOOL', marked_for_export) END,
  'colour', CASE WHEN colour IS NOT NULL THEN json_object('S', colour) END)) AS VARCHAR) AS item
FROM st
