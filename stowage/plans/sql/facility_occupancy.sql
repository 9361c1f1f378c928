-- Per facility: units, units ever rented, open contracts and listed monthly rent (from the unit and contract tables).
WITH u AS (SELECT * FROM (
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
)), c AS (SELECT * FROM (
WITH u AS (
  SELECT line_id, any_value(facility_name) AS f, any_value(unit_number) AS t,
         any_value(unit_size) AS size, any_value(unit_type) AS unit_type
  FROM unit_export GROUP BY line_id
), typed AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(t, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n FROM u
), firsts AS (
  SELECT f, n, arg_min_null(size, line_id) AS size, arg_min_null(unit_type, line_id) AS unit_type
  FROM typed WHERE f IS NOT NULL AND n IS NOT NULL GROUP BY f, n
), ur AS (
  SELECT line_id, any_value(facility_name) AS f, any_value(unit_number) AS t, any_value(monthly_rent) AS rent_text
  FROM rent_roll_export GROUP BY line_id
), rents AS (
  SELECT f, n, arg_max(rent, line_id) AS rent FROM (
    SELECT line_id, f, TRY_CAST(NULLIF(regexp_extract(t, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n,
           TRY_CAST(NULLIF(regexp_extract(rent_text, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS rent
    FROM ur)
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
),
units AS (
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
),
unit_keys AS (SELECT row_number() OVER (ORDER BY f, n) AS unitid, f, n FROM axis),
tr AS (
  SELECT line_id, any_value(first_name) AS fn, any_value(last_name) AS ln, any_value(phone) AS ph, any_value(email) AS em
  FROM rent_roll_export GROUP BY line_id
), c AS (
  SELECT line_id,
         regexp_replace(fn, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g') AS firstname,
         regexp_replace(ln, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g') AS lastname,
         em AS email,
         replace(regexp_replace(ph, '[^\pL\p{Nd}_\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]', '', 'g'), ' ', '') AS phone
  FROM tr
), tt AS (
  SELECT firstname, lastname, email, phone, min(line_id) AS first_line FROM c GROUP BY ALL
),
tenants AS (SELECT row_number() OVER (ORDER BY first_line) AS tenantid, firstname, lastname, email, phone FROM tt),
dr AS (
  SELECT line_id, any_value(rent_start_date) AS s, any_value(rent_end_date) AS e FROM rent_roll_export GROUP BY line_id
), dp AS (
  SELECT line_id, s, e,
    coalesce(
      CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(s, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(s, '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(s, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(s, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(s, '[0-9]{8}') THEN try_strptime(s, '%Y%m%d') END,
      CASE WHEN regexp_full_match(s, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN try_strptime(s, '%b %d, %Y') END,
      CASE WHEN regexp_full_match(s, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(s, '%B %d, %Y') END,
      CASE WHEN regexp_full_match(s, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN try_strptime(s, '%d %b %Y') END,
      CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%dT%H:%M:%S') END,
      CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(s, '%m/%d/%Y %H:%M') END
    ) AS startdate,
    coalesce(
      CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(e, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(e, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(e, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(e, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(e, '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(e, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(e, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(e, '[0-9]{8}') THEN try_strptime(e, '%Y%m%d') END,
      CASE WHEN regexp_full_match(e, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN try_strptime(e, '%b %d, %Y') END,
      CASE WHEN regexp_full_match(e, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(e, '%B %d, %Y') END,
      CASE WHEN regexp_full_match(e, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN try_strptime(e, '%d %b %Y') END,
      CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(e, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(e, '%Y-%m-%dT%H:%M:%S') END,
      CASE WHEN regexp_full_match(e, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(e, '%m/%d/%Y %H:%M') END
    ) AS enddate
  FROM dr
),
rows AS (
  SELECT c.line_id, c.firstname, c.lastname, c.email, c.phone, x.f, x.n, x.owed, dp.startdate, dp.enddate, dp.s
  FROM c
  JOIN (SELECT line_id, any_value(facility_name) AS f,
               TRY_CAST(NULLIF(regexp_extract(any_value(unit_number), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n,
               TRY_CAST(NULLIF(regexp_extract(any_value(current_rent_owed), '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS owed,
               TRY_CAST(NULLIF(regexp_extract(any_value(monthly_rent), '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS rent
        FROM rent_roll_export GROUP BY line_id) x ON x.line_id = c.line_id
  JOIN dp ON dp.line_id = c.line_id
  WHERE dp.s IS NOT NULL AND dp.s <> ''
)
SELECT CAST(row_number() OVER (ORDER BY rows.line_id) AS BIGINT) AS rentalcontractid,
       CAST(unit_keys.unitid AS BIGINT) AS unitid, CAST(tenants.tenantid AS BIGINT) AS tenantid,
       rows.startdate, rows.enddate,
       CASE WHEN abs(round(CAST(CAST(rows.owed AS VARCHAR) AS DECIMAL(38,10)), 2)) < 100000000
            THEN CAST(round(CAST(CAST(rows.owed AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS currentamountowed
FROM rows
LEFT JOIN unit_keys ON unit_keys.f = rows.f AND unit_keys.n = rows.n
LEFT JOIN tenants ON tenants.firstname IS NOT DISTINCT FROM rows.firstname AND tenants.lastname IS NOT DISTINCT FROM rows.lastname
  AND tenants.email IS NOT DISTINCT FROM rows.email AND tenants.phone IS NOT DISTINCT FROM rows.phone
)), f AS (SELECT * FROM (
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS facilityid, name
FROM (SELECT DISTINCT facility_name AS name FROM unit_export WHERE facility_name IS NOT NULL)
)),
per_unit AS (SELECT unitid, count(*) AS contracts, count_if(enddate IS NULL) AS open FROM c GROUP BY unitid),
per_facility AS (
  SELECT u.facilityid, count(*) AS units, count_if(per_unit.contracts > 0) AS rented_units,
         coalesce(sum(per_unit.open), 0) AS open_contracts, CAST(sum(u.monthlyrent) AS DECIMAL(20,2)) AS listed_monthly_rent
  FROM u LEFT JOIN per_unit USING (unitid) GROUP BY u.facilityid
)
SELECT f.facilityid, f.name, CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(rented_units, 0) AS BIGINT) AS rented_units,
       CAST(coalesce(open_contracts, 0) AS BIGINT) AS open_contracts, listed_monthly_rent
FROM f LEFT JOIN per_facility USING (facilityid)
