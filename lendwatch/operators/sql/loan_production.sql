-- Loans originated per day, 2024-06-23 00:00:00 to 2024-06-30 23:59:59, in day-of-month order.
WITH d AS (
    SELECT CAST(origination_ts AS DATE) AS orig_date, count(*) AS loans
    FROM loan_accounts
    WHERE origination_ts BETWEEN TIMESTAMP '2024-06-23 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
    GROUP BY 1
)
SELECT orig_date, strftime(orig_date, '%B %-d') AS label, loans,
       CAST(row_number() OVER (ORDER BY day(orig_date), orig_date) AS INTEGER) AS ord
FROM d
