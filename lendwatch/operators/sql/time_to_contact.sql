-- Mean wait per call date for loan-campaign agent calls, 2024-06-23 00:00:00 to 2024-06-30 00:00:00.
WITH kept AS (
    SELECT call_ts,
           string_split(string_split(params, ':')[1:3][-1], '=')[-1] AS v
    FROM call_records
    WHERE call_ts >= TIMESTAMP '2024-06-23 00:00:00'
      AND call_ts <= TIMESTAMP '2024-06-30 00:00:00'
      AND lower(rtrim(campaign)) IN ('loans<-', 'loanpredictive<-')
      AND peer_account IS NOT NULL
      AND lower(rtrim(peer_account)) NOT IN ('powerdialer', 'predictive')
      AND params IS NOT NULL
)
SELECT CAST(call_ts AS DATE) AS call_date,
       strftime(CAST(call_ts AS DATE), '%B %-d') AS label,
       round_even(avg(CASE WHEN regexp_full_match(v, '[0-9]') THEN CAST(v AS DOUBLE) ELSE 0 END), 0) AS avg_wait
FROM kept
WHERE length(v) < 2
GROUP BY 1, 2
