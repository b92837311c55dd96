-- Clients created per month and how many of them hold a loan.
SELECT CAST(date_trunc('month', b.created_ts) AS DATE) AS month, count(*) AS customers,
       count(CASE WHEN EXISTS (SELECT 1 FROM loan_accounts l WHERE l.client_id = b.client_id) THEN 1 END) AS borrowing
FROM borrowers b
WHERE b.created_ts IS NOT NULL
GROUP BY 1
