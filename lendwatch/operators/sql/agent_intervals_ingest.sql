-- Distinct readable interval rows with parsed seconds and state.
SELECT DISTINCT agent, stat_ts, CAST(stat_ts AS DATE) AS stat_date,
       TRY_CAST(json_extract_string(stats_json, '$.logged') AS DOUBLE) AS logged,
       TRY_CAST(json_extract_string(stats_json, '$.occupation') AS DOUBLE) AS occupation,
       json_extract_string(stats_json, '$.state') AS state,
       stats_json
FROM agent_intervals
WHERE CASE WHEN json_valid(stats_json) THEN json_type(stats_json) = 'OBJECT' ELSE false END
