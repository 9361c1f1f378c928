-- Manifest against landed files: distinct landing ids per export file, non-empty data lines per raw CSV file.
WITH landed AS (
  SELECT file_name, sum(n) AS landed_rows FROM (
    SELECT file_name, count(DISTINCT line_id) AS n FROM unit_export GROUP BY file_name
    UNION ALL SELECT file_name, count(DISTINCT line_id) FROM rent_roll_export GROUP BY file_name
    UNION ALL SELECT file_name, count_if(line_no > 1 AND regexp_replace(line, '\r$', '') <> '')
              FROM (SELECT DISTINCT file_name, line_no, line FROM export_lines) GROUP BY file_name
  ) GROUP BY file_name
)
SELECT coalesce(m.file_name, l.file_name) AS file_name, m.declared_rows, CAST(l.landed_rows AS BIGINT) AS landed_rows,
       CASE WHEN l.file_name IS NULL THEN 'missing' WHEN m.file_name IS NULL THEN 'unlisted'
            WHEN m.declared_rows IS NULL THEN 'undeclared' WHEN m.declared_rows <> l.landed_rows THEN 'mismatch' ELSE 'match' END AS status
FROM export_files m FULL OUTER JOIN landed l ON m.file_name = l.file_name
