-- Charge-off rate per calendar month in which collections started.
WITH c AS (
    SELECT CAST(date_trunc('month', collection_start_ts) AS DATE) AS month,
           count(CASE WHEN loan_status IS NOT NULL AND rtrim(loan_status) <> '' THEN 1 END) AS counted,
           count(CASE WHEN lower(rtrim(loan_status)) IN ('returned item', 'returned item paid off', 'charged off')
                      THEN 1 END) AS charged
    FROM loan_accounts
    WHERE collection_start_ts IS NOT NULL
    GROUP BY 1
)
SELECT month, counted, charged, CASE WHEN counted = 0 THEN NULL ELSE (100 * charged) // counted END AS percent
FROM c
