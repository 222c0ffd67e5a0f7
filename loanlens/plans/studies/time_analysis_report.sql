-- Headline of the time study: default rate and label per disbursement cohort.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT strftime(disbursement_date, '%Y-%m') AS cohort_month, count(*) AS total_loans,
             count(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_loans
      FROM l GROUP BY 1),
r AS (SELECT *, CAST((20000 * defaulted_loans + total_loans) // (2 * total_loans) AS DOUBLE) / 100 AS default_rate_pct
      FROM g)
SELECT cohort_month, total_loans, defaulted_loans, default_rate_pct,
       CASE WHEN default_rate_pct < 5 THEN 'Normal' WHEN default_rate_pct < 10 THEN 'Warning'
            WHEN default_rate_pct < 15 THEN 'High Risk' ELSE 'Severe Crisis' END AS risk_classification
FROM r ORDER BY cohort_month
