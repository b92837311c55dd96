-- Every dated history principal with its month, for checking the quartile estimates.
SELECT CAST(date_trunc('month', effective_ts) AS DATE) AS month, CAST(outstanding_principal AS DOUBLE) AS v
FROM loan_events
WHERE effective_ts IS NOT NULL
