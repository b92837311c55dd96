-- Exact distinct caller numbers and calls per call date.
SELECT CAST(call_ts AS DATE) AS call_date,
       CAST(count(DISTINCT caller_number) AS DOUBLE) AS callers,
       count(DISTINCT call_id) AS calls
FROM call_records
GROUP BY 1
