-- Each loan's latest history entry at or before 2024-06-30 23:59:59 (ties to the highest id).
SELECT loan_id, history_id, effective_ts, loan_status, outstanding_principal, outstanding_total
FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY effective_ts DESC, history_id DESC) AS rn
    FROM loan_events
    WHERE effective_ts IS NOT NULL AND effective_ts <= TIMESTAMP '2024-06-30 23:59:59'
)
WHERE rn = 1
