-- Clients created from 2024-04-01 00:00:00 to 2024-06-30 23:59:59.
SELECT 'New customers count' AS label, count(*) AS customers
FROM borrowers
WHERE created_ts BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
