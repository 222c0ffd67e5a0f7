-- Borrowers in five equal-count income groups with each group's range.
WITH c AS (SELECT DISTINCT * FROM customers),
q AS (SELECT annual_income, ntile(5) OVER (ORDER BY annual_income, customer_id) AS quintile FROM c)
SELECT quintile, count(*) AS borrowers, min(annual_income) AS min_income, max(annual_income) AS max_income
FROM q GROUP BY quintile
