-- Value per year and from that year to the end.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT year(disbursement_date) AS year, sum(CAST(loan_amount AS DECIMAL(18,2))) AS amount FROM l GROUP BY 1)
SELECT year, amount, sum(amount) OVER (ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining_amount FROM g
