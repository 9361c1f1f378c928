-- Phone text without punctuation (anything but letters, digits, '_' and white space), then without spaces.
SELECT line_id, any_value(phone) AS phone,
       replace(regexp_replace(any_value(phone), '[^\pL\p{Nd}_\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{1680}\x{2028}\x{2029}\x{0085}]', '', 'g'), ' ', '') AS phone_clean
FROM rent_roll_export GROUP BY line_id
