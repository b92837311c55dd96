-- Per month of 2023-01 to 2024-06, loans by status before its start and before its end.
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
), states AS (
    SELECT m.month, e.loan_id,
           arg_max(ROW(lower(rtrim(loan_status))), ROW(effective_ts, history_id)) FILTER (effective_ts < m.month) AS f,
           arg_max(ROW(lower(rtrim(loan_status)), outstanding_principal), ROW(effective_ts, history_id)) AS t
    FROM months m JOIN loan_events e ON e.effective_ts < m.month + INTERVAL 1 MONTH
    GROUP BY m.month, e.loan_id
    HAVING count(*) FILTER (effective_ts < m.month) > 0
)
SELECT month, f[1] AS from_status, t[1] AS to_status, count(*) AS loans, sum(t[2]) AS principal
FROM states GROUP BY ALL
