-- Return rate per calendar month of payment history.
WITH c AS (
    SELECT CAST(date_trunc('month', effective_ts) AS DATE) AS month,
           count(CASE WHEN lower(rtrim(payment_status)) IN ('checked', 'rejected', 'none') THEN 1 END) AS settled,
           count(CASE WHEN lower(rtrim(payment_status)) IN ('rejected', 'none') THEN 1 END) AS returned
    FROM loan_payments
    WHERE effective_ts IS NOT NULL
    GROUP BY 1
)
SELECT month, settled, returned, CASE WHEN settled = 0 THEN NULL ELSE (100 * returned) // settled END AS percent
FROM c
