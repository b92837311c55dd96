-- Each raw store name, its loans and whether each named-store metric selects it.
SELECT store_name, count(*) AS loans,
       coalesce(lower(rtrim(store_name)) = ' st01-leadbuy-elw', false) AS matches_st01,
       coalesce(lower(rtrim(store_name)) = 'st02-organic-elw', false) AS matches_st02
FROM loan_accounts
GROUP BY store_name
