-- Loans and principal per origination date and store key.
SELECT CAST(origination_ts AS DATE) AS orig_date, lower(rtrim(store_name)) AS store,
       count(*) AS loans, CAST(sum(principal) AS DECIMAL(28, 2)) AS principal
FROM loan_accounts
GROUP BY 1, 2
