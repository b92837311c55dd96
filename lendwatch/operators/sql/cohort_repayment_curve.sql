-- Per store and origination month, the share of the money lent that had come back by each later month.
WITH loans AS (
    SELECT loan_id, lower(rtrim(store_name)) AS store, CAST(date_trunc('month', origination_ts) AS DATE) AS cohort_month, principal
    FROM loan_accounts WHERE origination_ts <= TIMESTAMP '2024-06-30 23:59:59'
), cohorts AS (
    SELECT store, cohort_month, count(*) AS loans, sum(principal) AS lent FROM loans GROUP BY ALL
), ages AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-06-01'))) AS age FROM cohorts
), paid AS (
    SELECT l.store, l.cohort_month, p.effective_ts, p.amount
    FROM loans l JOIN loan_payments p ON p.loan_id = l.loan_id
    WHERE lower(rtrim(p.payment_status)) = 'checked' AND p.effective_ts <= TIMESTAMP '2024-06-30 23:59:59'
)
SELECT a.store, a.cohort_month, a.age, a.loans, a.lent, coalesce(sum(p.amount), 0) AS repaid,
       CASE WHEN a.lent <> 0 THEN 100 * CAST(coalesce(sum(p.amount), 0) AS DOUBLE) / CAST(a.lent AS DOUBLE) END AS percent
FROM ages a
LEFT JOIN paid p ON p.store IS NOT DISTINCT FROM a.store AND p.cohort_month = a.cohort_month
 AND p.effective_ts < a.cohort_month + to_months(CAST(a.age + 1 AS INTEGER))
GROUP BY a.store, a.cohort_month, a.age, a.loans, a.lent
