-- Lines written more than 24 hours before the latest line of their file.
WITH l AS (SELECT line_id, any_value(file_name) AS file_name, any_value(extracted_at) AS extracted_at FROM rent_roll_export GROUP BY line_id),
f AS (SELECT file_name, max(extracted_at) AS file_latest FROM l GROUP BY file_name)
SELECT l.line_id, l.file_name, l.extracted_at, f.file_latest,
       CAST(epoch_us(f.file_latest) - epoch_us(l.extracted_at) AS DOUBLE) / 3600000000 AS lag_hours
FROM l JOIN f USING (file_name)
WHERE l.extracted_at < f.file_latest - INTERVAL 24 HOUR
