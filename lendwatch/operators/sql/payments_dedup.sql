-- Payments written twice under two ids collapsed to the lowest id.
SELECT min(payment_id) AS payment_id, loan_id, effective_ts, payment_status, is_debit, amount, payment_method, return_code
FROM loan_payments
GROUP BY loan_id, effective_ts, payment_status, is_debit, amount, payment_method, return_code
