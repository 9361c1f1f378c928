-- Units whose rent-roll rows carry two or more distinct non-NULL rents, with the latest rent and row count.
WITH units AS (
WITH u AS (
  SELECT line_id, any_value(facility_name) AS f, any_value(unit_number) AS t,
         any_value(unit_size) AS size, any_value(unit_type) AS unit_type
  FROM unit_export GROUP BY line_id
), typed AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(t, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n FROM u
), firsts AS (
  SELECT f, n, arg_min_null(size, line_id) AS size, arg_min_null(unit_type, line_id) AS unit_type
  FROM typed WHERE f IS NOT NULL AND n IS NOT NULL GROUP BY f, n
), r AS (
  SELECT line_id, any_value(facility_name) AS f, any_value(unit_number) AS t, any_value(monthly_rent) AS rent_text
  FROM rent_roll_export GROUP BY line_id
), rents AS (
  SELECT f, n, arg_max(rent, line_id) AS rent FROM (
    SELECT line_id, f, TRY_CAST(NULLIF(regexp_extract(t, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n,
           TRY_CAST(NULLIF(regexp_extract(rent_text, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS rent
    FROM r)
  WHERE rent IS NOT NULL AND f IS NOT NULL AND n IS NOT NULL GROUP BY f, n
), fac AS (
  SELECT row_number() OVER (ORDER BY name) AS facilityid, name
  FROM (SELECT DISTINCT facility_name AS name FROM unit_export WHERE facility_name IS NOT NULL)
), parts AS (
  SELECT firsts.*, list_transform(
           string_split(regexp_replace(upper(replace(replace(replace(size, '  ', ' '), '(', ''), ')', '')), '^\s+|\s+$', '', 'g'), ' '),
           lambda x: string_split(x, 'X')) AS p
  FROM firsts
), dims AS (
  SELECT *, p[1] AS vals, CASE WHEN len(p) >= 2 THEN p[2] END AS legend FROM parts
), axis AS (
  SELECT *,
    CASE WHEN list_position(legend, 'W') > 0 THEN vals[list_position(legend, 'W')] END AS w,
    CASE WHEN list_position(legend, 'L') > 0 THEN vals[list_position(legend, 'L')] END AS l,
    CASE WHEN list_position(legend, 'H') > 0 THEN vals[list_position(legend, 'H')] END AS h
  FROM dims
)
SELECT CAST(row_number() OVER (ORDER BY axis.f, axis.n) AS BIGINT) AS unitid,
       CAST(fac.facilityid AS BIGINT) AS facilityid, CAST(axis.n AS VARCHAR) AS number,
       CASE WHEN regexp_full_match(w, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(w AS DOUBLE) END AS unitwidth,
       CASE WHEN regexp_full_match(l, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(l AS DOUBLE) END AS unitlength,
       CASE WHEN regexp_full_match(h, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(h AS DOUBLE) END AS unitheight,
       axis.unit_type AS unittype,
       CASE WHEN abs(round(CAST(CAST(rents.rent AS VARCHAR) AS DECIMAL(38,10)), 2)) < 100000000
            THEN CAST(round(CAST(CAST(rents.rent AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS monthlyrent
FROM axis LEFT JOIN rents ON axis.f = rents.f AND axis.n = rents.n
LEFT JOIN fac ON fac.name = axis.f
), keys AS (
  SELECT row_number() OVER (ORDER BY f, n) AS unitid, f, n FROM (
    SELECT DISTINCT facility_name AS f,
           TRY_CAST(NULLIF(regexp_extract(unit_number, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n
    FROM unit_export) WHERE f IS NOT NULL AND n IS NOT NULL
), s AS (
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
), per AS (
  SELECT facilityName AS f, unitNumber AS n, count(DISTINCT monthlyRent) AS distinct_rents,
         arg_max(monthlyRent, id) FILTER (WHERE monthlyRent IS NOT NULL) AS latest_rent, count(*) AS rows
  FROM s GROUP BY facilityName, unitNumber
)
SELECT CAST(keys.unitid AS BIGINT) AS unitid, per.distinct_rents, per.latest_rent, per.rows
FROM per JOIN keys ON keys.f = per.f AND keys.n = per.n WHERE per.distinct_rents >= 2
