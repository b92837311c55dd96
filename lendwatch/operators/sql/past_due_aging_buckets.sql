-- Loans in collections by disjoint age bucket (days since collections started) with their principal.
WITH a AS (
    SELECT date_diff('day', CAST(collection_start_ts AS DATE), DATE '2024-06-30') AS age, principal
    FROM loan_accounts
    WHERE collection_start_ts IS NOT NULL
), b AS (
    SELECT * FROM (VALUES (0, '0-10', 0, 10), (11, '11-30', 11, 30), (31, '31-60', 31, 60),
                          (61, '61-90', 61, 90), (91, 'over 90', 91, 2147483647)) AS t(lo, bucket, a_lo, a_hi)
)
SELECT b.lo, b.bucket, count(a.age) AS loans, CAST(sum(a.principal) AS DECIMAL(28, 2)) AS principal
FROM b LEFT JOIN a ON a.age BETWEEN b.a_lo AND b.a_hi
GROUP BY b.lo, b.bucket
