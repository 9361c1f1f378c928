-- Width, length and height of each unit line by its axis legend; resolved when all three are read or the size is NULL.
WITH u AS (
  SELECT line_id, any_value(unit_size) AS unitSize FROM unit_export GROUP BY line_id
), parts AS (
  SELECT *, list_transform(
           string_split(regexp_replace(upper(replace(replace(replace(unitSize, '  ', ' '), '(', ''), ')', '')), '^\s+|\s+$', '', 'g'), ' '),
           lambda x: string_split(x, 'X')) AS p
  FROM u
), axis AS (
  SELECT line_id, unitSize,
    CASE WHEN len(p) >= 2 AND list_position(p[2], 'W') > 0 THEN p[1][list_position(p[2], 'W')] END AS w,
    CASE WHEN len(p) >= 2 AND list_position(p[2], 'L') > 0 THEN p[1][list_position(p[2], 'L')] END AS l,
    CASE WHEN len(p) >= 2 AND list_position(p[2], 'H') > 0 THEN p[1][list_position(p[2], 'H')] END AS h
  FROM parts
), dims AS (
  SELECT line_id, unitSize,
    CASE WHEN regexp_full_match(w, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(w AS DOUBLE) END AS unitwidth,
    CASE WHEN regexp_full_match(l, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(l AS DOUBLE) END AS unitlength,
    CASE WHEN regexp_full_match(h, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(h AS DOUBLE) END AS unitheight
  FROM axis
)
SELECT *, unitSize IS NULL OR (unitwidth IS NOT NULL AND unitlength IS NOT NULL AND unitheight IS NOT NULL) AS resolved FROM dims
