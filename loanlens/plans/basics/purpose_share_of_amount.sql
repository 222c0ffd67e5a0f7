-- Each purpose's exact value and share of the whole.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT loan_purpose, sum(CAST(loan_amount AS DECIMAL(18,2))) AS amount, sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS v FROM l GROUP BY loan_purpose),
t AS (SELECT *, sum(v) OVER () AS tv FROM g)
SELECT loan_purpose, amount, CASE WHEN tv <> 0 THEN CAST(sign(v) * ((2 * abs(v) * 10000 + tv) // (2 * tv)) AS DOUBLE) / 100 END AS share_pct FROM t
