-- Loans with a non-cleared debit at their first debit time, that time in the last 91 days.
WITH d AS (
    SELECT * FROM loan_payments
    WHERE is_debit IS NOT NULL AND is_debit <> 0 AND effective_ts IS NOT NULL
), f AS (
    SELECT loan_id, min(effective_ts) AS d1 FROM d GROUP BY loan_id
)
SELECT 'FPD' AS label, count(DISTINCT f.loan_id) AS loans
FROM f JOIN d ON d.loan_id = f.loan_id AND d.effective_ts = f.d1
WHERE d.payment_status IS NOT NULL AND lower(rtrim(d.payment_status)) <> 'checked'
  AND f.d1 BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
