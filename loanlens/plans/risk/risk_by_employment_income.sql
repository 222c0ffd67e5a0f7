-- Loans, defaults and rate per employment type (as stored) and income band.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
j AS (SELECT l.loan_status, c.employment_type,
             CASE WHEN c.annual_income < 300000 THEN 0 WHEN c.annual_income <= 600000 THEN 1
                  WHEN c.annual_income <= 1200000 THEN 2 WHEN c.annual_income > 1200000 THEN 3 END AS o
      FROM l JOIN c ON l.customer_id = c.customer_id),
g AS (SELECT employment_type, o, count(*) AS total_loans,
             count(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_count
      FROM j GROUP BY employment_type, o)
SELECT employment_type,
       CASE o WHEN 0 THEN '<3L' WHEN 1 THEN '3L-6L' WHEN 2 THEN '6L-12L' WHEN 3 THEN '12L+' END AS income_segment,
       total_loans, defaulted_count,
       CAST((20000 * defaulted_count + total_loans) // (2 * total_loans) AS DOUBLE) / 100 AS default_rate_pct
FROM g ORDER BY default_rate_pct DESC, employment_type NULLS FIRST, coalesce(o, 4)
