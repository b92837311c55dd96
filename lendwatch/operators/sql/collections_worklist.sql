-- Open loans in collections on 2024-06-30: what is owed, the last cleared debit, and the calls since collections began.
WITH listed AS (
    SELECT * FROM loan_accounts
    WHERE collection_start_ts <= TIMESTAMP '2024-06-30 23:59:59'
      AND lower(rtrim(loan_status)) IN ('new loan', 'pending collection', 'pending paid off',
                                        'returned item pending paid off', 'returned item')
)
SELECT l.loan_id, l.client_id,
       CAST(date_diff('day', l.collection_start_ts, DATE '2024-06-30') AS INTEGER) AS days_in_collections,
       (SELECT e.outstanding_total FROM loan_events e
        WHERE e.loan_id = l.loan_id AND e.effective_ts <= TIMESTAMP '2024-06-30 23:59:59'
        ORDER BY e.effective_ts DESC, e.history_id DESC LIMIT 1) AS owed,
       (SELECT max(p.effective_ts) FROM loan_payments p
        WHERE p.loan_id = l.loan_id AND p.is_debit <> 0 AND lower(rtrim(p.payment_status)) = 'checked'
          AND p.effective_ts <= TIMESTAMP '2024-06-30 23:59:59') AS last_cleared_ts,
       count(DISTINCT c.call_id) AS calls, max(c.call_ts) AS last_call_ts
FROM listed l
LEFT JOIN call_records c
  ON l.loan_number = string_split(string_split(c.params, ':')[1], '=')[-1]
 AND c.call_ts >= l.collection_start_ts AND c.call_ts <= TIMESTAMP '2024-06-30 23:59:59'
GROUP BY ALL
