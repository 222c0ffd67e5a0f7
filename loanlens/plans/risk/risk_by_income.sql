-- Loans, defaults, rate and defaulted value in crores per contiguous income band.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
j AS (SELECT l.loan_status, CAST(round(l.loan_amount * 100) AS HUGEINT) AS paise,
             CASE WHEN c.annual_income < 300000 THEN 0 WHEN c.annual_income <= 600000 THEN 1
                  WHEN c.annual_income <= 1200000 THEN 2 WHEN c.annual_income > 1200000 THEN 3 END AS o
      FROM l JOIN c ON l.customer_id = c.customer_id),
g AS (SELECT o, count(*) AS total_loans,
             count(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_count,
             coalesce(sum(paise) FILTER (WHERE loan_status = 'Defaulted'), 0) AS v
      FROM j GROUP BY o)
SELECT CASE o WHEN 0 THEN '<3L' WHEN 1 THEN '3L-6L' WHEN 2 THEN '6L-12L' WHEN 3 THEN '12L+' END AS income_segment,
       total_loans, defaulted_count,
       CAST((20000 * defaulted_count + total_loans) // (2 * total_loans) AS DOUBLE) / 100 AS default_rate_pct,
       CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS defaulted_amount_cr
FROM g ORDER BY defaulted_amount_cr DESC, coalesce(o, 4)
