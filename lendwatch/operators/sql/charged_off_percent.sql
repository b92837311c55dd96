-- Charged-off share among loans in collections since 2024-04-01 with a non-empty status.
WITH c AS (
    SELECT count(CASE WHEN loan_status IS NOT NULL AND rtrim(loan_status) <> '' THEN 1 END) AS d,
           count(CASE WHEN lower(rtrim(loan_status)) IN ('returned item', 'returned item paid off', 'charged off')
                      THEN 1 END) AS c
    FROM loan_accounts
    WHERE collection_start_ts BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
)
SELECT 'Percent of Charged Off' AS label, CASE WHEN d = 0 THEN NULL ELSE (100 * c) // d END AS percent
FROM c
