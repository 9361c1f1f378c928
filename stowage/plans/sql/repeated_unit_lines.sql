-- Units listed on two or more lines, and whether every line has the same size and type.
WITH s AS (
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
)
SELECT facilityName, unitNumber, count(*) AS lines, min(id) AS first_id,
       count(DISTINCT (unitSize, unitType)) = 1 AS same_content
FROM s WHERE facilityName IS NOT NULL AND unitNumber IS NOT NULL
GROUP BY facilityName, unitNumber HAVING count(*) >= 2
