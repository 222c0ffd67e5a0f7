-- Loans, defaults, rate and exposure in crores per age band.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
j AS (SELECT l.loan_status, CAST(round(l.loan_amount * 100) AS HUGEINT) AS paise,
             CASE WHEN c.age < 25 THEN 0 WHEN c.age <= 35 THEN 1 WHEN c.age <= 45 THEN 2
                  WHEN c.age <= 60 THEN 3 WHEN c.age > 60 THEN 4 END AS o
      FROM l JOIN c ON l.customer_id = c.customer_id),
g AS (SELECT o, count(*) AS total_loans,
             count(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_count, sum(paise) AS v
      FROM j GROUP BY o)
SELECT CASE o WHEN 0 THEN '18-24' WHEN 1 THEN '25-35' WHEN 2 THEN '36-45' WHEN 3 THEN '46-60'
              WHEN 4 THEN '60+' END AS age_segment,
       total_loans, defaulted_count,
       CAST((20000 * defaulted_count + total_loans) // (2 * total_loans) AS DOUBLE) / 100 AS default_rate_pct,
       CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS total_exposure_cr
FROM g ORDER BY coalesce(o, 5)
