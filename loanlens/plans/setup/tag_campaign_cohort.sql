-- Customers who joined in May 2023 with a score under 620 form the campaign cohort.
WITH c AS (SELECT DISTINCT customer_id, customer_since, cibil_score FROM customers)
SELECT customer_id, customer_since, cibil_score,
       CASE WHEN strftime(customer_since, '%Y-%m') = '2023-05' AND cibil_score < 620 THEN 'MAY_EXPANSION' END
         AS campaign_flag
FROM c
