-- Productivity per agent and calendar day over all interval history.
WITH v AS (
    SELECT agent, CAST(stat_ts AS DATE) AS stat_date,
           CASE WHEN json_valid(stats_json) THEN
               CASE WHEN json_type(stats_json) = 'OBJECT'
                    THEN TRY_CAST(json_extract_string(stats_json, '$.logged') AS DOUBLE) END END AS logged,
           CASE WHEN json_valid(stats_json) THEN
               CASE WHEN json_type(stats_json) = 'OBJECT'
                    THEN TRY_CAST(json_extract_string(stats_json, '$.occupation') AS DOUBLE) END END AS occupation
    FROM agent_intervals
)
SELECT agent, stat_date, count(*) AS intervals,
       round_even(coalesce(sum(CASE WHEN occupation > 900 THEN 900 ELSE occupation END) * 100
                           / sum(CASE WHEN logged > 900 THEN 900 ELSE logged END), 0), 0) AS production
FROM v
WHERE logged > 0
GROUP BY agent, stat_date
