-- Groups of two or more landing ids whose ten text columns are equal (NULL equal to NULL).
WITH l AS (
  SELECT line_id, any_value(file_name) AS file_name, any_value(facility_name) AS a, any_value(unit_number) AS b,
         any_value(first_name) AS c, any_value(last_name) AS d, any_value(phone) AS e, any_value(email) AS f,
         any_value(rent_start_date) AS g, any_value(rent_end_date) AS h, any_value(monthly_rent) AS i, any_value(current_rent_owed) AS j
  FROM rent_roll_export GROUP BY line_id
)
SELECT min(line_id) AS first_line_id, count(*) AS copies, count(DISTINCT file_name) AS files
FROM l GROUP BY a, b, c, d, e, f, g, h, i, j HAVING count(*) >= 2
