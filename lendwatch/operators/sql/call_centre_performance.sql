-- Per site from 2024-06-23 to 2024-06-30: staff and calls, each placed by the agent's latest login before it.
WITH v AS (
    SELECT agent, stat_ts,
           CASE WHEN json_valid(stats_json) THEN
               CASE WHEN json_type(stats_json) = 'OBJECT'
                    THEN TRY_CAST(json_extract_string(stats_json, '$.logged') AS DOUBLE) END END AS logged,
           CASE WHEN json_valid(stats_json) THEN
               CASE WHEN json_type(stats_json) = 'OBJECT'
                    THEN TRY_CAST(json_extract_string(stats_json, '$.occupation') AS DOUBLE) END END AS occupation
    FROM agent_intervals
    WHERE stat_ts >= TIMESTAMP '2024-06-23 00:00:00' AND stat_ts <= TIMESTAMP '2024-06-30 23:59:59'
), staff AS (
    SELECT v.*, (SELECT max(ROW(login_ts, login_id, site)) FROM agent_logins g WHERE g.agent = v.agent AND g.login_ts <= v.stat_ts)[3] AS site
    FROM v WHERE logged > 0
), calls AS (
    SELECT DISTINCT call_id, peer_account AS agent, call_ts, coalesce(lower(rtrim(disposition)) = 'answered', false) AS answered, duration_s
    FROM call_records
    WHERE call_ts >= TIMESTAMP '2024-06-23 00:00:00' AND call_ts <= TIMESTAMP '2024-06-30 23:59:59'
      AND lower(rtrim(peer_account)) NOT IN ('powerdialer', 'predictive')
), placed AS (
    SELECT c.*, (SELECT max(ROW(login_ts, login_id, site)) FROM agent_logins g WHERE g.agent = c.agent AND g.login_ts <= c.call_ts)[3] AS site
    FROM calls c
), s AS (
    SELECT lower(rtrim(site)) AS site, count(DISTINCT agent) AS agents, sum(least(logged, 900)) AS logged,
           coalesce(sum(CASE WHEN occupation > 900 THEN 900 ELSE occupation END), 0) AS occupied
    FROM staff GROUP BY 1
), t AS (
    SELECT lower(rtrim(site)) AS site, count(*) AS calls, count(*) FILTER (answered) AS answered,
           avg(duration_s) FILTER (answered) AS talk
    FROM placed GROUP BY 1
)
SELECT CASE coalesce(s.site, t.site) WHEN 'alder park' THEN 'Alder Park' WHEN 'quarry hill' THEN 'Quarry Hill' END AS site,
       coalesce(agents, 0) AS agents, coalesce(logged, 0) AS logged_seconds, coalesce(occupied, 0) AS occupied_seconds,
       coalesce(round_even(occupied * 100 / logged, 0), 0) AS production,
       coalesce(calls, 0) AS calls, coalesce(answered, 0) AS answered, talk AS mean_talk_seconds
FROM s FULL JOIN t ON s.site IS NOT DISTINCT FROM t.site
