-- Distinct borrowers, defaults and default rate per credit-score band.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
j AS (SELECT l.customer_id, l.loan_status,
             CASE WHEN c.cibil_score < 600 THEN 0 WHEN c.cibil_score <= 650 THEN 1
                  WHEN c.cibil_score BETWEEN 651 AND 700 THEN 2 WHEN c.cibil_score BETWEEN 701 AND 750 THEN 3
                  WHEN c.cibil_score > 750 THEN 4 END AS o
      FROM l JOIN c ON l.customer_id = c.customer_id),
g AS (SELECT o, count(DISTINCT customer_id) AS total_customers, count(*) AS n,
             count(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_count
      FROM j GROUP BY o)
SELECT CASE o WHEN 0 THEN '<600' WHEN 1 THEN '600-650' WHEN 2 THEN '651-700' WHEN 3 THEN '701-750'
              WHEN 4 THEN '750+' END AS cibil_segment,
       total_customers, defaulted_count,
       CAST((20000 * defaulted_count + n) // (2 * n) AS DOUBLE) / 100 AS default_rate_pct
FROM g ORDER BY coalesce(o, 5)
