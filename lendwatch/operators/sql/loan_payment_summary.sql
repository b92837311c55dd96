-- Per loan: debit and credit counts, first two debit times, returned payments and debit amount.
WITH t AS (
    SELECT loan_id,
           count(CASE WHEN is_debit IS NOT NULL AND is_debit <> 0 THEN 1 END) AS debits,
           count(CASE WHEN is_debit = 0 THEN 1 END) AS credits,
           min(CASE WHEN is_debit IS NOT NULL AND is_debit <> 0 THEN effective_ts END) AS first_debit_ts,
           count(CASE WHEN lower(rtrim(payment_status)) IN ('rejected', 'none') THEN 1 END) AS rejected,
           CAST(sum(CASE WHEN is_debit IS NOT NULL AND is_debit <> 0 THEN amount END) AS DECIMAL(28, 2)) AS debit_amount
    FROM loan_payments
    GROUP BY loan_id
)
SELECT t.loan_id, t.debits, t.credits, t.first_debit_ts,
       (SELECT min(p.effective_ts) FROM loan_payments p
        WHERE p.loan_id = t.loan_id AND p.is_debit IS NOT NULL AND p.is_debit <> 0
          AND p.effective_ts > t.first_debit_ts) AS second_debit_ts,
       t.rejected, t.debit_amount
FROM t
