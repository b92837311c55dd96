-- Logged and occupied seconds of every interval row, raw and capped at 900.
WITH v AS (
    SELECT agent, stat_ts,
           CASE WHEN json_valid(stats_json) THEN
               CASE WHEN json_type(stats_json) = 'OBJECT'
                    THEN TRY_CAST(json_extract_string(stats_json, '$.logged') AS DOUBLE) END END AS logged,
           CASE WHEN json_valid(stats_json) THEN
               CASE WHEN json_type(stats_json) = 'OBJECT'
                    THEN TRY_CAST(json_extract_string(stats_json, '$.occupation') AS DOUBLE) END END AS occupation
    FROM agent_intervals
)
SELECT agent, stat_ts, logged, occupation,
       CASE WHEN logged > 900 THEN 900.0 ELSE logged END AS logged_capped,
       CASE WHEN occupation > 900 THEN 900.0 ELSE occupation END AS occupation_capped
FROM v
