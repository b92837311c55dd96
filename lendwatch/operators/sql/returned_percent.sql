-- Rejected share of settled payments effective 2024-04-01 00:00:00 to 2024-06-30 23:59:59.
WITH c AS (
    SELECT count(CASE WHEN lower(rtrim(payment_status)) IN ('rejected', 'none') THEN 1 END) AS r,
           count(CASE WHEN lower(rtrim(payment_status)) IN ('checked', 'rejected', 'none') THEN 1 END) AS s
    FROM loan_payments
    WHERE effective_ts BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
)
SELECT 'Percent of rejected' AS label, CASE WHEN s = 0 THEN NULL ELSE (100 * r) // s END AS percent
FROM c
