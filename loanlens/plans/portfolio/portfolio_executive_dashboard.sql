-- One-row executive view with the health label on the rounded rate.
WITH l AS (SELECT DISTINCT * FROM loans),
a AS (SELECT count(*) AS total_loans,
             count(*) FILTER (WHERE loan_status = 'Active') AS active_count,
             count(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_count,
             count(*) FILTER (WHERE loan_status = 'Overdue') AS overdue_count,
             sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS v,
             coalesce(sum(CAST(round(loan_amount * 100) AS HUGEINT))
                      FILTER (WHERE loan_status IN ('Defaulted', 'Overdue')), 0) AS r
      FROM l),
b AS (SELECT *, CASE WHEN total_loans > 0 THEN
        CAST((20000 * defaulted_count + total_loans) // (2 * total_loans) AS DOUBLE) / 100 END AS rate
      FROM a)
SELECT total_loans, active_count, defaulted_count, overdue_count,
       CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS portfolio_value_cr,
       CASE WHEN total_loans > 0 THEN CAST(sign(r) * ((2 * abs(r) + 10000000) // 20000000) AS DOUBLE) / 100 END
         AS at_risk_value_cr,
       rate AS default_rate_pct,
       CASE WHEN rate < 5 THEN 'HEALTHY' WHEN rate < 10 THEN 'MODERATE RISK'
            WHEN rate < 15 THEN 'HIGH RISK' WHEN rate >= 15 THEN 'CRITICAL' END AS health_classification
FROM b
