-- Per month, forms and applicants, those known as clients, and those with a loan within 30 days of a form.
WITH ok AS (
    SELECT * FROM application_forms
    WHERE datatype IS NOT NULL AND rtrim(datatype) <> ''
      AND payload IS NOT NULL AND rtrim(payload) <> ''
      AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
), numbers AS (
    SELECT received_ts, trim(json_extract_string(payload, '$.DisplayNumber'), ' ') AS d FROM ok WHERE len(json_keys(payload)) > 0
), forms AS (
    SELECT CAST(date_trunc('month', received_ts) AS DATE) AS month, received_ts, ltrim(d, '0') AS number
    FROM numbers WHERE regexp_full_match(d, '[0-9]+')
), clients AS (
    SELECT DISTINCT client_id, ltrim(trim(display_number, ' '), '0') AS number
    FROM borrowers WHERE regexp_full_match(trim(display_number, ' '), '[0-9]+')
), funded AS (
    SELECT DISTINCT f.month, f.number
    FROM forms f JOIN clients c ON c.number = f.number JOIN loan_accounts l ON l.client_id = c.client_id
    WHERE l.origination_ts >= f.received_ts AND l.origination_ts <= f.received_ts + INTERVAL 720 HOURS
)
SELECT f.month, count(*) AS forms, count(DISTINCT f.number) AS applicants,
       count(DISTINCT f.number) FILTER (f.number IN (SELECT number FROM clients)) AS clients,
       (SELECT count(*) FROM funded x WHERE x.month = f.month) AS funded
FROM forms f GROUP BY f.month
