-- Loans and first/second/third payment defaults per origination month.
WITH d AS (
    SELECT loan_id, effective_ts,
           payment_status IS NOT NULL AND lower(rtrim(payment_status)) <> 'checked' AS bad
    FROM loan_payments
    WHERE is_debit IS NOT NULL AND is_debit <> 0 AND effective_ts IS NOT NULL
), t1 AS (
    SELECT loan_id, min(effective_ts) AS d1 FROM d GROUP BY loan_id
), t2 AS (
    SELECT t1.loan_id, t1.d1, (SELECT min(x.effective_ts) FROM d x WHERE x.loan_id = t1.loan_id AND x.effective_ts > t1.d1) AS d2
    FROM t1
), f AS (
    SELECT t2.loan_id,
           EXISTS (SELECT 1 FROM d WHERE d.loan_id = t2.loan_id AND d.bad AND d.effective_ts = t2.d1) AS fpd,
           EXISTS (SELECT 1 FROM d WHERE d.loan_id = t2.loan_id AND d.bad AND d.effective_ts > t2.d1) AS spd,
           EXISTS (SELECT 1 FROM d WHERE d.loan_id = t2.loan_id AND d.bad AND d.effective_ts > t2.d2) AS tpd
    FROM t2
)
SELECT CAST(date_trunc('month', l.origination_ts) AS DATE) AS cohort_month, count(*) AS loans,
       count(CASE WHEN f.fpd THEN 1 END) AS fpd_loans,
       count(CASE WHEN f.spd THEN 1 END) AS spd_loans,
       count(CASE WHEN f.tpd THEN 1 END) AS tpd_loans
FROM loan_accounts l LEFT JOIN f ON f.loan_id = l.loan_id
GROUP BY 1
