-- Every institution with its loans, defaults, default rate, days to default, defaulted value and grade.
WITH l AS (SELECT DISTINCT * FROM loans),
p AS (SELECT institution_id, count(*) AS loans, count_if(loan_status = 'Defaulted') AS defaults,
             sum(CASE WHEN loan_status = 'Defaulted' AND default_date IS NOT NULL
                      THEN datediff('day', disbursement_date, default_date) END) AS days,
             count_if(loan_status = 'Defaulted' AND default_date IS NOT NULL) AS dated,
             sum(CASE WHEN loan_status = 'Defaulted' THEN CAST(round(loan_amount * 100) AS HUGEINT) END) AS v
      FROM l GROUP BY institution_id),
j AS (SELECT i.institution_id, i.institution_name, i.institution_type, i.placement_rate,
             coalesce(p.loans, 0) AS loans, coalesce(p.defaults, 0) AS defaults, p.days, p.dated, coalesce(p.v, 0) AS v
      FROM institutions i LEFT JOIN p ON i.institution_id = p.institution_id),
r AS (SELECT *, CASE WHEN loans <> 0 THEN
                  CAST(sign(defaults) * ((2 * abs(defaults) * 10000 + loans) // (2 * loans)) AS DOUBLE) / 100
                END AS rate
      FROM j)
SELECT institution_id, institution_name, institution_type, placement_rate, loans, defaults,
       rate AS default_rate_pct,
       CASE WHEN dated <> 0 THEN CAST(sign(days) * ((2 * abs(days) + dated) // (2 * dated)) AS DOUBLE) END
         AS avg_days_to_default,
       CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS defaulted_value_cr,
       CASE WHEN rate < 5 THEN 'HEALTHY' WHEN rate >= 5 AND rate < 10 THEN 'MODERATE RISK'
            WHEN rate >= 10 AND rate < 15 THEN 'HIGH RISK' WHEN rate >= 15 THEN 'CRITICAL' END AS risk_grade
FROM r
ORDER BY default_rate_pct DESC NULLS LAST, institution_id
