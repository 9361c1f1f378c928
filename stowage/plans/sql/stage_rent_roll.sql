-- Typed rent-roll staging: one row per line_id, dense id in line_id order, strict numbers, dates as text.
WITH r AS (
  SELECT line_id, any_value(facility_name) AS facility_name, any_value(unit_number) AS unit_number,
         any_value(first_name) AS first_name, any_value(last_name) AS last_name, any_value(phone) AS phone,
         any_value(email) AS email, any_value(rent_start_date) AS rent_start_date, any_value(rent_end_date) AS rent_end_date,
         any_value(monthly_rent) AS monthly_rent, any_value(current_rent_owed) AS current_rent_owed
  FROM rent_roll_export GROUP BY line_id
), t AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(unit_number, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n,
    TRY_CAST(NULLIF(regexp_extract(monthly_rent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS rent,
    TRY_CAST(NULLIF(regexp_extract(current_rent_owed, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS owed
  FROM r
)
SELECT CAST(row_number() OVER (ORDER BY line_id) AS BIGINT) AS id, line_id, facility_name AS facilityName, n AS unitNumber,
       first_name AS firstName, last_name AS lastName, phone, email, rent_start_date AS rentStartDate,
       rent_end_date AS rentEndDate, rent AS monthlyRent, owed AS currentRentOwed,
       NOT ((coalesce(unit_number <> '', false) AND n IS NULL) OR (coalesce(monthly_rent <> '', false) AND rent IS NULL)
            OR (coalesce(current_rent_owed <> '', false) AND owed IS NULL)) AS valid
FROM t
