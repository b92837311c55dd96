-- Saveable forms as typed records: a datatype, and a payload that is a non-empty JSON object.
WITH ok AS (
    SELECT * FROM application_forms
    WHERE datatype IS NOT NULL AND rtrim(datatype) <> ''
      AND payload IS NOT NULL AND rtrim(payload) <> ''
      AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
), parsed AS (
    SELECT form_id, datatype, payload,
           json_extract_string(payload, '$.DisplayNumber') AS display_number,
           json_extract_string(payload, '$.DateApplicationReceived') AS d
    FROM ok
    WHERE len(json_keys(payload)) > 0
)
SELECT form_id, datatype, display_number,
       CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d') THEN TRY_CAST(d AS TIMESTAMP) END
           AS received_at,
       payload
FROM parsed
