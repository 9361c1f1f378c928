-- Longest value and non-NULL count of each text column of both staging tables.
WITH su AS (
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
), sr AS (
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
)
SELECT 'stage_units' AS table_name, 'facilityName' AS column_name, CAST(max(length(facilityName)) AS INTEGER) AS max_length, count(facilityName) AS non_null FROM su
UNION ALL SELECT 'stage_units' AS table_name, 'unitSize' AS column_name, CAST(max(length(unitSize)) AS INTEGER) AS max_length, count(unitSize) AS non_null FROM su
UNION ALL SELECT 'stage_units' AS table_name, 'unitType' AS column_name, CAST(max(length(unitType)) AS INTEGER) AS max_length, count(unitType) AS non_null FROM su
UNION ALL SELECT 'stage_rent_roll', 'facilityName', CAST(max(length(facilityName)) AS INTEGER), count(facilityName) FROM sr
UNION ALL SELECT 'stage_rent_roll', 'firstName', CAST(max(length(firstName)) AS INTEGER), count(firstName) FROM sr
UNION ALL SELECT 'stage_rent_roll', 'lastName', CAST(max(length(lastName)) AS INTEGER), count(lastName) FROM sr
UNION ALL SELECT 'stage_rent_roll', 'phone', CAST(max(length(phone)) AS INTEGER), count(phone) FROM sr
UNION ALL SELECT 'stage_rent_roll', 'email', CAST(max(length(email)) AS INTEGER), count(email) FROM sr
UNION ALL SELECT 'stage_rent_roll', 'rentStartDate', CAST(max(length(rentStartDate)) AS INTEGER), count(rentStartDate) FROM sr
UNION ALL SELECT 'stage_rent_roll', 'rentEndDate', CAST(max(length(rentEndDate)) AS INTEGER), count(rentEndDate) FROM sr
