-- Facilities whose name is longer than 100 characters, trailing spaces counted.
SELECT facilityid, name, CAST(length(name) AS INTEGER) AS name_length FROM (
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS facilityid, name
FROM (SELECT DISTINCT facility_name AS name FROM unit_export WHERE facility_name IS NOT NULL)
) WHERE length(name) > 100
