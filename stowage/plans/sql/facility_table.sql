-- Facilities: distinct non-NULL facility names of the unit list, keyed in binary name order.
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS facilityid, name
FROM (SELECT DISTINCT facility_name AS name FROM unit_export WHERE facility_name IS NOT NULL)
