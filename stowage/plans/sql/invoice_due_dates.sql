-- First invoice due date of every rental: the 1st of the month after its start, time of day kept.
SELECT line_id, startdate,
       CAST(date_trunc('month', startdate) + INTERVAL 1 MONTH + (startdate - date_trunc('day', startdate)) AS TIMESTAMP) AS invoiceduedate
FROM (
WITH r AS (
  SELECT line_id, any_value(rent_start_date) AS s, any_value(rent_end_date) AS e FROM rent_roll_export GROUP BY line_id
), p AS (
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
  FROM r
)
SELECT line_id, s AS rentStartDate, e AS rentEndDate, startdate, enddate,
       (s IS NOT NULL AND startdate IS NULL) AS start_unreadable
FROM p
)
