-- Value in crores per status (paise summed exactly, rounded once).
WITH l AS (SELECT DISTINCT * FROM loans),
s AS (SELECT loan_status, sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS v FROM l GROUP BY loan_status)
SELECT loan_status,
       CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS total_value_cr
FROM s ORDER BY total_value_cr DESC, loan_status
