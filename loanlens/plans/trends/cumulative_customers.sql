-- New customers per joining month and the running total acquired.
WITH c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT strftime(customer_since, '%Y-%m') AS join_month, count(*) AS new_customers FROM c GROUP BY 1)
SELECT join_month, new_customers, CAST(sum(new_customers) OVER (ORDER BY join_month) AS BIGINT) AS cumulative_customers
FROM g ORDER BY join_month
