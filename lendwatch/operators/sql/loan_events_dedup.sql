-- History entries written twice under two ids collapsed to the lowest id.
SELECT min(history_id) AS history_id, loan_id, effective_ts, loan_status, outstanding_principal, outstanding_total, memo
FROM loan_events
GROUP BY loan_id, effective_ts, loan_status, outstanding_principal, outstanding_total, memo
