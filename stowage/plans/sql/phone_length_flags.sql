-- Tenants whose cleaned phone is not 9 or 10 ASCII digits.
SELECT tenantid, phone, CAST(length(phone) AS INTEGER) AS phone_length FROM (
WITH r AS (
  SELECT line_id, any_value(first_name) AS fn, any_value(last_name) AS ln, any_value(phone) AS ph, any_value(email) AS em
  FROM rent_roll_export GROUP BY line_id
), c AS (
  SELECT line_id,
         regexp_replace(fn, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g') AS firstname,
         regexp_replace(ln, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g') AS lastname,
         em AS email,
         replace(regexp_replace(ph, '[^\pL\p{Nd}_\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]', '', 'g'), ' ', '') AS phone
  FROM r
), t AS (
  SELECT firstname, lastname, email, phone, min(line_id) AS first_line FROM c GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS tenantid, firstname, lastname, email, phone FROM t
) WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{9,10}')
