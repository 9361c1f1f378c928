-- Hours from extraction to delivery, and whether a later-extracted file of the same system and kind arrived first.
SELECT a.file_name,
       CAST(epoch_us(a.delivered_at) - epoch_us(a.extracted_at) AS DOUBLE) / 3600000000 AS lag_hours,
       EXISTS (SELECT 1 FROM export_files b
               WHERE b.source_system = a.source_system AND b.kind = a.kind AND b.delivered_at IS NOT NULL
                 AND b.extracted_at > a.extracted_at AND b.delivered_at < a.delivered_at) AS out_of_order
FROM export_files a WHERE a.delivered_at IS NOT NULL
