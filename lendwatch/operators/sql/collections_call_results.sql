-- Per agent, answered collections calls and the debits that cleared within seven days of the last talk.
WITH calls AS (
    SELECT DISTINCT c.call_id, c.call_ts, c.peer_account AS agent, l.loan_id
    FROM call_records c
    JOIN loan_accounts l ON l.loan_number = string_split(string_split(c.params, ':')[1], '=')[-1]
    WHERE lower(rtrim(c.campaign)) = 'collections<-' AND lower(rtrim(c.disposition)) = 'answered'
      AND lower(rtrim(c.peer_account)) NOT IN ('powerdialer', 'predictive')
), credited AS (
    SELECT p.payment_id, any_value(p.amount) AS amount, any_value(p.effective_ts) AS paid_ts,
           max(ROW(c.call_ts, c.call_id, c.agent)) AS talk
    FROM loan_payments p
    JOIN calls c ON c.loan_id = p.loan_id AND c.call_ts <= p.effective_ts
    WHERE p.is_debit <> 0 AND lower(rtrim(p.payment_status)) = 'checked'
    GROUP BY p.payment_id
), paid AS (
    SELECT talk[3] AS agent, count(*) AS payments, sum(amount) AS amount
    FROM credited WHERE paid_ts <= talk[1] + INTERVAL 7 DAYS
    GROUP BY 1
), agents AS (
    SELECT agent, count(*) AS calls, count(DISTINCT loan_id) AS loans FROM calls GROUP BY agent
)
SELECT agent, calls, loans, coalesce(payments, 0) AS payments, coalesce(amount, 0) AS amount
FROM agents LEFT JOIN paid USING (agent)
