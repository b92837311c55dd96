-- Payments and amounts per effective date, direction and status key.
SELECT CAST(effective_ts AS DATE) AS eff_date, is_debit, lower(rtrim(payment_status)) AS status,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM loan_payments
GROUP BY 1, 2, 3
