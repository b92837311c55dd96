-- Loans per client with first and last origination.
SELECT client_id, count(*) AS loans, min(origination_ts) AS first_origination_ts,
       max(origination_ts) AS last_origination_ts, count(*) >= 2 AS repeat
FROM loan_accounts
WHERE client_id IS NOT NULL
GROUP BY client_id
