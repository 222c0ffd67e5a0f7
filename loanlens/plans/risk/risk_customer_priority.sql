-- The 50 borrowers with defaults scoring highest for collection.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
d AS (SELECT customer_id, count(*) AS default_count,
             sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS paise
      FROM l WHERE loan_status = 'Defaulted' GROUP BY customer_id),
s AS (SELECT d.customer_id, d.default_count,
             CAST(CAST(d.paise AS DECIMAL(38, 0)) / 100 AS DOUBLE) AS total_default_amount,
             c.cibil_score AS min_cibil_score
      FROM d JOIN c ON d.customer_id = c.customer_id)
SELECT customer_id, default_count, total_default_amount, min_cibil_score,
       CAST(2 * default_count AS DOUBLE) + total_default_amount / 100000.0
         + CAST(800 - min_cibil_score AS DOUBLE) / 10.0 AS priority_score
FROM s ORDER BY priority_score DESC, customer_id LIMIT 50
