-- Loans per status and their share, halves rounded away from zero.
WITH l AS (SELECT DISTINCT * FROM loans),
s AS (SELECT loan_status, count(*) AS loan_count FROM l GROUP BY loan_status),
t AS (SELECT sum(loan_count) AS n FROM s)
SELECT loan_status, loan_count,
       CAST((20000 * loan_count + n) // (2 * n) AS DOUBLE) / 100 AS percentage
FROM s, t
ORDER BY loan_count DESC, loan_status
