-- Money lent, paid and returned per loan, numbered in time order, with the running amount still out.
WITH notices AS (
    SELECT payment_id, min(returned_ts) AS returned_ts FROM payment_returns GROUP BY payment_id
), paid AS (
    SELECT min(p.payment_id) AS payment_id, p.loan_id, p.effective_ts, p.amount, min(n.returned_ts) AS returned_ts
    FROM loan_payments p LEFT JOIN notices n ON n.payment_id = p.payment_id
    WHERE lower(rtrim(p.payment_status)) = 'checked' AND p.effective_ts IS NOT NULL AND p.amount IS NOT NULL
    GROUP BY p.loan_id, p.effective_ts, p.payment_status, p.is_debit, p.amount, p.payment_method, p.return_code
), entries AS (
    SELECT loan_id, origination_ts AS entry_ts, 1 AS kind, 'lent' AS entry, NULL AS payment_id, principal AS amount FROM loan_accounts
    UNION ALL SELECT loan_id, effective_ts, 2, 'payment', payment_id, -amount FROM paid
    UNION ALL SELECT loan_id, returned_ts, 3, 'returned', payment_id, amount FROM paid WHERE returned_ts IS NOT NULL
)
SELECT e.loan_id, row_number() OVER w AS entry_no, entry_ts, entry, payment_id, amount,
       CASE WHEN l.principal IS NOT NULL THEN sum(amount) OVER (w ROWS UNBOUNDED PRECEDING) END AS balance
FROM entries e JOIN loan_accounts l ON l.loan_id = e.loan_id
WINDOW w AS (PARTITION BY e.loan_id ORDER BY entry_ts, kind, payment_id)
