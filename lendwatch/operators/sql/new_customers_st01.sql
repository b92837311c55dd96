-- Loans at the lead-buying store (one leading space) whose client is new in the last 91 days.
SELECT 'New customers count' AS label, count(*) AS loans
FROM loan_accounts l
JOIN borrowers b ON b.client_id = l.client_id
WHERE lower(rtrim(l.store_name)) = ' st01-leadbuy-elw'
  AND b.created_ts BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
