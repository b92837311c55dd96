-- Loans per status key, with the open flag.
SELECT lower(rtrim(loan_status)) AS status, count(*) AS loans,
       coalesce(lower(rtrim(loan_status)) IN ('new loan', 'pending collection', 'pending paid off',
                                              'returned item pending paid off', 'returned item'), false) AS is_open
FROM loan_accounts
GROUP BY 1, 3
