-- Loans per year and percentage change from the previous listed year.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT year(disbursement_date) AS year, count(*) AS loans FROM l GROUP BY 1),
p AS (SELECT year, loans, loans - lag(loans) OVER (ORDER BY year) AS d, lag(loans) OVER (ORDER BY year) AS prev FROM g)
SELECT year, loans, CASE WHEN prev <> 0 THEN CAST(sign(d) * ((2 * abs(d) * 10000 + prev) // (2 * prev)) AS DOUBLE) / 100 END AS pct_change FROM p
