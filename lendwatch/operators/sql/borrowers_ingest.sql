-- Borrowers with a flag for display numbers of exactly nine ASCII digits.
SELECT client_id, display_number, created_ts, state, email, source,
       coalesce(regexp_full_match(display_number, '[0-9]{9}'), false) AS display_valid
FROM borrowers
