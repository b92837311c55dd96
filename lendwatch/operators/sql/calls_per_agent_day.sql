-- Distinct calls and distinct answered calls per call date and peer account.
SELECT CAST(call_ts AS DATE) AS call_date, peer_account,
       count(DISTINCT call_id) AS calls,
       count(DISTINCT CASE WHEN disposition = 'ANSWERED' THEN call_id END) AS answered
FROM call_records
GROUP BY 1, 2
