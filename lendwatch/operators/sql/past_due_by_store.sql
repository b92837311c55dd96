-- Loans per store key whose collections started within each bounded horizon.
WITH s AS (SELECT DISTINCT lower(rtrim(store_name)) AS store FROM loan_accounts),
h AS (SELECT * FROM (VALUES (10, TIMESTAMP '2024-06-20 00:00:00'), (30, TIMESTAMP '2024-05-31 00:00:00'),
                            (60, TIMESTAMP '2024-05-01 00:00:00'), (90, TIMESTAMP '2024-04-01 00:00:00')) AS t(horizon, lo))
SELECT s.store, h.horizon,
       (SELECT count(*) FROM loan_accounts l
        WHERE lower(rtrim(l.store_name)) IS NOT DISTINCT FROM s.store
          AND l.collection_start_ts BETWEEN h.lo AND TIMESTAMP '2024-06-30 23:59:59') AS loans
FROM s CROSS JOIN h
