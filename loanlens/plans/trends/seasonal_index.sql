-- Mean loans of each calendar month over the mean of all year-months.
WITH l AS (SELECT DISTINCT * FROM loans),
ym AS (SELECT year(disbursement_date) AS y, month(disbursement_date) AS m, count(*) AS c FROM l GROUP BY 1, 2),
pm AS (SELECT m, count(*) AS k, sum(c) AS s FROM ym GROUP BY m),
a AS (SELECT count(*) AS ka, sum(c) AS sa FROM ym)
SELECT CAST(m AS BIGINT) AS calendar_month, k AS years_observed,
       CAST((2 * s * 100 + k) // (2 * k) AS DOUBLE) / 100 AS avg_monthly_loans,
       CAST((2 * s * ka * 10000 + k * sa) // (2 * k * sa) AS DOUBLE) / 10000 AS seasonal_index
FROM pm, a ORDER BY m
