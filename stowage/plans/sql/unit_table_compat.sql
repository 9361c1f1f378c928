-- Compatible units: every unit line paired with every distinct rent of its unit, NULL rent counted.
WITH u AS (
  SELECT line_id, any_value(facility_name) AS f, any_value(unit_number) AS t,
         any_value(unit_size) AS size, any_value(unit_type) AS unit_type
  FROM unit_export GROUP BY line_id
), typed AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(t, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n FROM u
), firsts AS (
  SELECT line_id, f, n, size, unit_type FROM typed WHERE f IS NOT NULL AND n IS NOT NULL
), r AS (
  SELECT line_id, any_value(facility_name) AS f, any_value(unit_number) AS t, any_value(monthly_rent) AS rent_text
  FROM rent_roll_export GROUP BY line_id
), rents AS (
  SELECT f, n, rent, min(line_id) AS rent_first FROM (
    SELECT line_id, f, TRY_CAST(NULLIF(regexp_extract(t, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n,
           TRY_CAST(NULLIF(regexp_extract(rent_text, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS rent
    FROM r)
  WHERE f IS NOT NULL AND n IS NOT NULL GROUP BY f, n, rent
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
SELECT CAST(row_number() OVER (ORDER BY axis.f, axis.n, axis.line_id, rents.rent_first NULLS FIRST) AS BIGINT) AS unitid,
       CAST(fac.facilityid AS BIGINT) AS facilityid, CAST(axis.n AS VARCHAR) AS number,
       CASE WHEN regexp_full_match(w, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(w AS DOUBLE) END AS unitwidth,
       CASE WHEN regexp_full_match(l, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(l AS DOUBLE) END AS unitlength,
       CASE WHEN regexp_full_match(h, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(h AS DOUBLE) END AS unitheight,
       axis.unit_type AS unittype,
       CASE WHEN abs(round(CAST(CAST(rents.rent AS VARCHAR) AS DECIMAL(38,10)), 2)) < 100000000
            THEN CAST(round(CAST(CAST(rents.rent AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS monthlyrent
FROM axis LEFT JOIN rents ON axis.f = rents.f AND axis.n = rents.n
LEFT JOIN fac ON fac.name = axis.f
