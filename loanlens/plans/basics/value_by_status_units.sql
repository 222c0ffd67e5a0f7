-- Value per status in lakhs and crores.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT loan_status, sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS v FROM l GROUP BY 1)
SELECT loan_status, CAST(sign(v) * ((2 * abs(v) + 100000) // 200000) AS DOUBLE) / 100 AS amount_lakh, CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS amount_cr FROM g
