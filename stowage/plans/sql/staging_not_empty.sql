-- Row count of each staging table (distinct landing ids) and whether it is empty.
SELECT 'unit' AS table_name, count(DISTINCT line_id) AS rows, count(DISTINCT line_id) = 0 AS empty FROM unit_export
UNION ALL SELECT 'rentRoll', count(DISTINCT line_id), count(DISTINCT line_id) = 0 FROM rent_roll_export
