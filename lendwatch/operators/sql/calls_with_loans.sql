-- Calls whose id field names a loan number, one row per call.
SELECT DISTINCT c.call_id, c.call_ts, l.loan_id, l.client_id
FROM call_records c
JOIN loan_accounts l
  ON l.loan_number = string_split(string_split(c.params, ':')[1], '=')[-1]
