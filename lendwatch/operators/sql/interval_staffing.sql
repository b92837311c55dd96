-- Per quarter hour: seconds of calls, most calls at one instant, agents logged and their seconds.
WITH calls AS (
    SELECT DISTINCT call_id, call_ts AS a, call_ts + to_seconds(duration_s) AS b
    FROM call_records
    WHERE duration_s > 0 AND lower(rtrim(peer_account)) NOT IN ('powerdialer', 'predictive')
), parts AS (
    SELECT q, greatest(a, q) AS a, least(b, q + INTERVAL 15 MINUTES) AS b
    FROM (SELECT a, b, unnest(generate_series(time_bucket(INTERVAL 15 MINUTES, a), b, INTERVAL 15 MINUTES)) AS q FROM calls)
    WHERE q < b
), peaks AS (
    SELECT q, max(n) AS peak FROM (
        SELECT x.q, x.a, count(*) AS n
        FROM (SELECT DISTINCT q, a FROM parts) x JOIN parts y ON y.q = x.q AND y.a <= x.a AND y.b > x.a
        GROUP BY x.q, x.a)
    GROUP BY q
), load AS (
    SELECT q, sum(epoch_us(b) - epoch_us(a)) / 1e6 AS seconds FROM parts GROUP BY q
), staff AS (
    SELECT q, count(*) AS agents, sum(s) AS seconds FROM (
        SELECT time_bucket(INTERVAL 15 MINUTES, stat_ts) AS q, agent, max(least(logged, 900)) AS s
        FROM (SELECT *, CASE WHEN json_valid(stats_json) THEN CASE WHEN json_type(stats_json) = 'OBJECT'
                         THEN TRY_CAST(json_extract_string(stats_json, '$.logged') AS DOUBLE) END END AS logged
              FROM agent_intervals)
        WHERE logged > 0 GROUP BY 1, 2)
    GROUP BY q
)
SELECT coalesce(load.q, staff.q) AS interval_start, coalesce(load.seconds, 0) AS call_seconds, coalesce(peak, 0) AS peak_calls,
       coalesce(agents, 0) AS agents, coalesce(staff.seconds, 0) AS logged_seconds
FROM load JOIN peaks ON peaks.q = load.q FULL JOIN staff ON staff.q = load.q
