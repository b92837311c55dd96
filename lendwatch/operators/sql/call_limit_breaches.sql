-- Collections calls with more than seven about the loan in seven days, or after a talk within them.
WITH calls AS (
    SELECT DISTINCT c.call_id, c.call_ts, l.loan_id,
           coalesce(lower(rtrim(c.disposition)) = 'answered', false) AS answered
    FROM call_records c
    JOIN loan_accounts l ON l.loan_number = string_split(string_split(c.params, ':')[1], '=')[-1]
    WHERE lower(rtrim(c.campaign)) = 'collections<-'
), counted AS (
    SELECT a.loan_id, a.call_id, a.call_ts, count(*) AS recent_calls,
           max(CASE WHEN b.answered AND b.call_ts < a.call_ts THEN b.call_ts END) AS last_talk_ts
    FROM calls a
    JOIN calls b ON b.loan_id = a.loan_id AND b.call_ts <= a.call_ts AND b.call_ts > a.call_ts - INTERVAL 7 DAYS
    GROUP BY a.loan_id, a.call_id, a.call_ts
)
SELECT * FROM counted WHERE recent_calls > 7 OR last_talk_ts IS NOT NULL
