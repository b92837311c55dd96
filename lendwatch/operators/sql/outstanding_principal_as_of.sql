-- Open loans and principal from each loan's latest entry at the end of each day 2024-06-23 .. 2024-06-30.
WITH days AS (
    SELECT CAST(d AS DATE) AS as_of
    FROM range(DATE '2024-06-23', DATE '2024-07-01', INTERVAL 1 DAY) AS t(d)
), latest AS (
    SELECT days.as_of, e.loan_status, e.outstanding_principal,
           row_number() OVER (PARTITION BY days.as_of, e.loan_id ORDER BY e.effective_ts DESC, e.history_id DESC) AS rn
    FROM days JOIN loan_events e
      ON e.effective_ts IS NOT NULL AND e.effective_ts <= CAST(days.as_of AS TIMESTAMP) + INTERVAL '23:59:59'
)
SELECT days.as_of,
       count(l.as_of) AS loans,
       CAST(sum(l.outstanding_principal) AS DECIMAL(28, 2)) AS principal
FROM days LEFT JOIN latest l
  ON l.as_of = days.as_of AND l.rn = 1
 AND lower(rtrim(l.loan_status)) IN ('new loan', 'pending collection', 'pending paid off',
                                     'returned item pending paid off', 'returned item')
GROUP BY days.as_of
