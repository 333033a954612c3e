-- Status and vehicle fields of each distinct lookup whose payload is a JSON object.
WITH l AS (SELECT DISTINCT ON (lookup_id) * FROM vehicle_lookups), s AS (
  SELECT lookup_id, registration, payload::JSON AS j FROM l
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT lookup_id, registration,
  CASE WHEN json_type(j, '$.statusCode') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.statusCode')::INTEGER END AS status_code,
  CASE WHEN json_type(j, '$.body') = 'OBJECT' THEN json_extract_string(j, '$.body.make') END AS make,
  CASE WHEN json_type(j, '$.body') <> 'OBJECT' THEN NULL
       WHEN json_type(j, '$.body.yearOfManufacture') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.body.yearOfManufacture')::BIGINT
       WHEN json_type(j, '$.body.yearOfManufacture') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.body.yearOfManufacture'), '[+-]?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.body.yearOfManufacture') AS BIGINT) END AS year_of_manufacture,
  CASE WHEN json_type(j, '$.body') <> 'OBJECT' THEN NULL
       WHEN json_type(j, '$.body.engineCapacity') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.body.engineCapacity')::BIGINT
       WHEN json_type(j, '$.body.engineCapacity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.body.engineCapacity'), '[+-]?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.body.engineCapacity') AS BIGINT) END AS engine_capacity,
  CASE WHEN json_type(j, '$.body') <> 'OBJECT' THEN NULL
       WHEN json_type(j, '$.body.co2Emissions') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.body.co2Emissions')::BIGINT
       WHEN json_type(j, '$.body.co2Emissions') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.body.co2Emissions'), '[+-]?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.body.co2Emissions') AS BIGINT) END AS co2_emissions,
  CASE WHEN json_type(j, '$.body') = 'OBJECT' THEN json_extract_string(j, '$.body.fuelType') END AS fuel_type,
  CASE WHEN json_type(j, '$.body') = 'OBJECT' AND json_type(j, '$.body.markedForExport') = 'BOOLEAN'
       THEN json_extract(j, '$.body.markedForExport')::BOOLEAN END AS marked_for_export,
  CASE WHEN json_type(j, '$.body') = 'OBJECT' THEN json_extract_string(j, '$.body.colour') END AS colour
FROM s
