-- Every all-digit wait value with its call date, for checking the quantile estimates.
WITH t AS (
    SELECT CAST(call_ts AS DATE) AS call_date,
           string_split(string_split(params, ':')[1:3][-1], '=')[-1] AS w
    FROM call_records
    WHERE params IS NOT NULL
)
SELECT call_date, CAST(w AS DOUBLE) AS w
FROM t
WHERE regexp_full_match(w, '[0-9]+')
