-- Borrowers per year of joining.
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT year(customer_since) AS year, count(*) AS borrowers FROM c GROUP BY 1
