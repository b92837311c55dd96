-- Distinct new clients (last 91 days) and their loans per store key.
SELECT lower(rtrim(l.store_name)) AS store, count(DISTINCT l.client_id) AS customers, count(*) AS loans
FROM loan_accounts l
JOIN borrowers b ON b.client_id = l.client_id
WHERE b.created_ts BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
GROUP BY 1
