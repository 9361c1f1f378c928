-- Failed values per mapped column of the rent roll; a column converts only without failures.
WITH l AS (SELECT line_id, any_value(unit_number) AS u, any_value(monthly_rent) AS m, any_value(current_rent_owed) AS c FROM rent_roll_export GROUP BY line_id)
SELECT column_name, target_type, failures, failures = 0 AS applied FROM (
  SELECT 'unit_number' AS column_name, 'BIGINT' AS target_type,
         count_if(u IS NOT NULL AND NOT regexp_full_match(u, '\s*[+-]?[0-9]+\s*')) AS failures FROM l
  UNION ALL SELECT 'monthly_rent', 'FLOAT', count_if(m IS NOT NULL AND NOT regexp_full_match(m, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')) FROM l
  UNION ALL SELECT 'current_rent_owed', 'FLOAT', count_if(c IS NOT NULL AND NOT regexp_full_match(c, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')) FROM l
)
