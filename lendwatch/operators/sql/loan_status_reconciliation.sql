-- Loans whose account status isn't that of their latest dated history entry, or that one side lacks.
WITH latest AS (
    SELECT loan_id, loan_status FROM loan_events WHERE effective_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY effective_ts DESC, history_id DESC) = 1
), both_sides AS (
    SELECT coalesce(a.loan_id, h.loan_id) AS loan_id,
           CASE WHEN a.loan_id IS NULL THEN 'no account' WHEN h.loan_id IS NULL THEN 'no history'
                WHEN lower(rtrim(a.loan_status)) IS DISTINCT FROM lower(rtrim(h.loan_status)) THEN 'differs' END AS problem,
           a.loan_status AS account_status, h.loan_status AS history_status
    FROM loan_accounts a FULL JOIN latest h ON a.loan_id = h.loan_id
)
SELECT * FROM both_sides WHERE problem IS NOT NULL
