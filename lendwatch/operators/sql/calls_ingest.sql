-- One row per distinct call (copies are exact), all columns, plus its call date.
SELECT DISTINCT call_id, call_ts, campaign, peer_account, params, duration_s, disposition, caller_number,
       CAST(call_ts AS DATE) AS call_date
FROM call_records
