-- Staged unit lines and rent-roll rows that cannot be published, with every reason, sorted.
WITH su AS (
  SELECT *, row_number() OVER (ORDER BY line_id) AS id,
         TRY_CAST(NULLIF(regexp_extract(t, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n
  FROM (SELECT line_id, any_value(facility_name) AS f, any_value(unit_number) AS t, any_value(unit_size) AS size,
               any_value(unit_type) AS unit_type FROM unit_export GROUP BY line_id)
), parts AS (
  SELECT *, list_transform(
           string_split(regexp_replace(upper(replace(replace(replace(size, '  ', ' '), '(', ''), ')', '')), '^\s+|\s+$', '', 'g'), ' '),
           lambda x: string_split(x, 'X')) AS p
  FROM su
), axis AS (
  SELECT *,
    list_transform(['W', 'L', 'H'], lambda a: CASE WHEN len(p) >= 2 AND list_position(p[2], a) > 0
                                              THEN regexp_full_match(coalesce(p[1][list_position(p[2], a)], ''), '[+-]?[0-9]+(\.[0-9]+)?') ELSE false END) AS ok
  FROM parts
), unit_flags AS (
  SELECT line_id, id, f, n, list_sort(list_filter([
      CASE WHEN f IS NULL THEN 'facility_missing' END,
      CASE WHEN t IS NULL OR t = '' THEN 'number_missing' END,
      CASE WHEN coalesce(t <> '', false) AND n IS NULL THEN 'number_not_integer' END,
      CASE WHEN length(rtrim(f)) > 100 THEN 'facility_name_too_long' END,
      CASE WHEN size IS NOT NULL AND NOT list_bool_and(ok) THEN 'size_unresolved' END,
      CASE WHEN length(rtrim(unit_type)) > 20 THEN 'type_too_long' END], lambda x: x IS NOT NULL)) AS reasons
  FROM axis
), known AS (SELECT DISTINCT f, n FROM unit_flags WHERE len(reasons) = 0 AND f IS NOT NULL AND n IS NOT NULL),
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
sr AS (
  SELECT x.*, row_number() OVER (ORDER BY x.line_id) AS id,
         TRY_CAST(NULLIF(regexp_extract(t, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n,
         TRY_CAST(NULLIF(regexp_extract(mr, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS rent,
         TRY_CAST(NULLIF(regexp_extract(co, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS owed,
         regexp_replace(fn, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g') AS first_clean,
         regexp_replace(ln, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g') AS last_clean,
         replace(regexp_replace(ph, '[^\pL\p{Nd}_\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]', '', 'g'), ' ', '') AS phone_clean
  FROM (SELECT line_id, any_value(facility_name) AS f, any_value(unit_number) AS t, any_value(first_name) AS fn,
               any_value(last_name) AS ln, any_value(phone) AS ph, any_value(email) AS em,
               any_value(monthly_rent) AS mr, any_value(current_rent_owed) AS co
        FROM rent_roll_export GROUP BY line_id) x
), rent_flags AS (
  SELECT sr.line_id, sr.id, list_sort(list_filter([
      CASE WHEN coalesce(t <> '', false) AND sr.n IS NULL THEN 'number_not_integer' END,
      CASE WHEN (coalesce(mr <> '', false) AND rent IS NULL) OR (coalesce(co <> '', false) AND owed IS NULL) THEN 'money_not_number' END,
      CASE WHEN abs(round(CAST(CAST(rent AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 100000000
             OR abs(round(CAST(CAST(owed AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 100000000 THEN 'money_out_of_range' END,
      CASE WHEN dp.s IS NULL OR dp.s = '' THEN 'start_missing' END,
      CASE WHEN dp.s IS NOT NULL AND dp.s <> '' AND dp.startdate IS NULL THEN 'start_unreadable' END,
      CASE WHEN length(rtrim(first_clean)) > 50 OR length(rtrim(last_clean)) > 50 THEN 'name_too_long' END,
      CASE WHEN length(rtrim(em)) > 100 THEN 'email_too_long' END,
      CASE WHEN length(rtrim(phone_clean)) > 20 THEN 'phone_too_long' END,
      CASE WHEN known.f IS NULL THEN 'unknown_unit' END], lambda x: x IS NOT NULL)) AS reasons
  FROM sr JOIN dp ON dp.line_id = sr.line_id LEFT JOIN known ON known.f = sr.f AND known.n = sr.n
)
SELECT 'unit' AS source, line_id, CAST(id AS BIGINT) AS id, reasons FROM unit_flags WHERE len(reasons) > 0
UNION ALL
SELECT 'rent_roll', line_id, CAST(id AS BIGINT), reasons FROM rent_flags WHERE len(reasons) > 0
