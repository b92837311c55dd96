-- Contact-time metric per call date and loan campaign over all call history.
WITH kept AS (
    SELECT call_ts,
           CASE WHEN lower(rtrim(campaign)) = 'loans<-' THEN 'LOANS<-' ELSE 'LOANPredictive<-' END AS campaign,
           string_split(string_split(params, ':')[1:3][-1], '=')[-1] AS v
    FROM call_records
    WHERE lower(rtrim(campaign)) IN ('loans<-', 'loanpredictive<-')
      AND peer_account IS NOT NULL
      AND lower(rtrim(peer_account)) NOT IN ('powerdialer', 'predictive')
      AND params IS NOT NULL
)
SELECT CAST(call_ts AS DATE) AS call_date, campaign, count(*) AS calls,
       round_even(avg(CASE WHEN regexp_full_match(v, '[0-9]') THEN CAST(v AS DOUBLE) ELSE 0 END), 0) AS avg_wait
FROM kept
WHERE length(v) < 2
GROUP BY 1, 2
