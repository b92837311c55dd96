-- The positional wait text of every call row and its contact-time value.
WITH t AS (
    SELECT call_id, call_ts,
           CASE WHEN params IS NOT NULL
                THEN string_split(string_split(params, ':')[1:3][-1], '=')[-1] END AS wait_text
    FROM call_records
)
SELECT call_id, call_ts, wait_text,
       CASE WHEN wait_text IS NULL OR length(wait_text) >= 2 THEN NULL
            WHEN regexp_full_match(wait_text, '[0-9]') THEN CAST(wait_text AS DOUBLE)
            ELSE 0.0 END AS wait_value
FROM t
