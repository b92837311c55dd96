-- Each debit with a dated return notice, and the loan's first later debit that cleared and never came back.
WITH notices AS (
    SELECT payment_id, min(returned_ts) AS returned_ts FROM payment_returns GROUP BY payment_id
), cleared AS (
    SELECT loan_id, effective_ts FROM loan_payments
    WHERE is_debit <> 0 AND lower(rtrim(payment_status)) = 'checked'
      AND payment_id NOT IN (SELECT payment_id FROM payment_returns)
)
SELECT p.payment_id, p.loan_id, any_value(p.amount) AS amount, n.returned_ts,
       min(c.effective_ts) AS cleared_ts,
       CAST(date_diff('day', n.returned_ts, min(c.effective_ts)) AS INTEGER) AS days
FROM loan_payments p
JOIN notices n ON n.payment_id = p.payment_id AND n.returned_ts IS NOT NULL
LEFT JOIN cleared c ON c.loan_id = p.loan_id AND c.effective_ts > n.returned_ts
WHERE p.is_debit <> 0
GROUP BY p.payment_id, p.loan_id, n.returned_ts
