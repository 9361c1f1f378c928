-- First and last names without surrounding Unicode white space.
SELECT line_id,
       regexp_replace(any_value(first_name), '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g') AS firstname,
       regexp_replace(any_value(last_name), '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g') AS lastname
FROM rent_roll_export GROUP BY line_id
