-- Unit lines that make no unit, with the first reason that applies.
WITH s AS (SELECT * FROM (
WITH lines AS (
  SELECT line_id, any_value(facility_name) AS facility_name, any_value(unit_number) AS unit_number,
         any_value(unit_size) AS unit_size, any_value(unit_type) AS unit_type
  FROM unit_export GROUP BY line_id
), typed AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(unit_number, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n
  FROM lines
)
SELECT CAST(row_number() OVER (ORDER BY line_id) AS BIGINT) AS id, line_id,
       facility_name AS facilityName, n AS unitNumber, unit_size AS unitSize, unit_type AS unitType,
       NOT (coalesce(unit_number <> '', false) AND n IS NULL) AS valid
FROM typed
))
SELECT line_id, id, facilityName, unit_number,
       CASE WHEN facilityName IS NULL THEN 'facility_missing'
            WHEN unit_number IS NULL OR unit_number = '' THEN 'number_missing' ELSE 'number_not_integer' END AS reason
FROM s JOIN (SELECT line_id AS lid, any_value(unit_number) AS unit_number FROM unit_export GROUP BY line_id) raw ON raw.lid = s.line_id
WHERE facilityName IS NULL OR unitNumber IS NULL
