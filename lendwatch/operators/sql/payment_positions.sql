-- Each dated debit with its dense position among its loan's debit times.
SELECT payment_id, loan_id, effective_ts, payment_status,
       CAST(dense_rank() OVER (PARTITION BY loan_id ORDER BY effective_ts) AS INTEGER) AS position
FROM loan_payments
WHERE is_debit IS NOT NULL AND is_debit <> 0 AND effective_ts IS NOT NULL
