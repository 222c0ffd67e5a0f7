-- Loans and defaults per region.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers)
SELECT s.region, count(*) AS loans, count_if(l.loan_status = 'Defaulted') AS defaulted
FROM l JOIN c ON l.customer_id = c.customer_id
JOIN dim_city ci ON c.city_id = ci.city_id JOIN dim_state s ON ci.state_id = s.state_id
GROUP BY s.region
