-- Productivity per agent over 2024-06-23 00:00:00 to 2024-06-30 23:59:59, with a gap-free rank.
WITH v AS (
    SELECT agent,
           CASE WHEN json_valid(stats_json) THEN
               CASE WHEN json_type(stats_json) = 'OBJECT'
                    THEN TRY_CAST(json_extract_string(stats_json, '$.logged') AS DOUBLE) END END AS logged,
           CASE WHEN json_valid(stats_json) THEN
               CASE WHEN json_type(stats_json) = 'OBJECT'
                    THEN TRY_CAST(json_extract_string(stats_json, '$.occupation') AS DOUBLE) END END AS occupation
    FROM agent_intervals
    WHERE stat_ts >= TIMESTAMP '2024-06-23 00:00:00' AND stat_ts <= TIMESTAMP '2024-06-30 23:59:59'
), p AS (
    SELECT agent,
           round_even(coalesce(sum(CASE WHEN occupation > 900 THEN 900 ELSE occupation END) * 100
                               / sum(CASE WHEN logged > 900 THEN 900 ELSE logged END), 0), 0) AS production
    FROM v
    WHERE logged > 0
    GROUP BY agent
)
SELECT agent, production,
       CAST(row_number() OVER (ORDER BY production DESC, agent ASC) AS INTEGER) AS rank
FROM p
