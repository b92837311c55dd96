-- Exact distinct borrowing clients and loans per store key.
SELECT lower(rtrim(store_name)) AS store, CAST(count(DISTINCT client_id) AS DOUBLE) AS customers, count(*) AS loans
FROM loan_accounts
GROUP BY 1
