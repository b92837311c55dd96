-- Each loan's first call on or after its origination date, and the delay.
WITH numbered AS (
  SELECT row_number() OVER () AS r, * FROM loan_accounts
), ranked AS (
  SELECT l.r, l.loan_id, l.origination_ts, c.call_id, c.call_ts,
         row_number() OVER (PARTITION BY l.r ORDER BY c.call_ts, c.call_id) AS place
  FROM numbered l
  LEFT JOIN call_records c
    ON l.loan_number = string_split(string_split(c.params, ':')[1], '=')[-1]
   AND c.call_ts >= date_trunc('day', l.origination_ts)
)
SELECT loan_id, origination_ts, call_id AS first_call_id, call_ts AS first_call_ts,
       CAST(date_diff('day', origination_ts, call_ts) AS INTEGER) AS days,
       coalesce(date_diff('day', origination_ts, call_ts) = 0, false) AS same_day
FROM ranked WHERE place = 1
