-- Institutions with at least five defaults: count, mean days to default, crores.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT i.institution_name,
             count(*) FILTER (WHERE l.loan_status = 'Defaulted') AS total_defaults,
             sum(l.default_date - l.disbursement_date) AS days, count(*) AS n,
             coalesce(sum(CAST(round(l.loan_amount * 100) AS HUGEINT))
                      FILTER (WHERE l.loan_status = 'Defaulted'), 0) AS v
      FROM l JOIN institutions i ON l.institution_id = i.institution_id
      WHERE l.default_date IS NOT NULL GROUP BY i.institution_name)
SELECT institution_name, total_defaults,
       CAST(sign(days) * ((2 * abs(days) + n) // (2 * n)) AS DOUBLE) AS avg_days_to_default,
       CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS total_defaulted_cr
FROM g WHERE total_defaults >= 5
ORDER BY avg_days_to_default, institution_name
