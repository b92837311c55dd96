-- Open-status loans per effective date, 2024-06-23 00:00:00 to 2024-06-30 23:59:00.
SELECT CAST(effective_ts AS DATE) AS eff_date, count(*) AS loans
FROM loan_accounts
WHERE effective_ts IS NOT NULL
  AND effective_ts BETWEEN TIMESTAMP '2024-06-23 00:00:00' AND TIMESTAMP '2024-06-30 23:59:00'
  AND lower(rtrim(loan_status)) IN ('new loan', 'pending collection', 'pending paid off',
                                    'returned item pending paid off', 'returned item')
GROUP BY 1
