-- Closed, active and at-risk loans and closure rate per disbursement cohort.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT strftime(disbursement_date, '%Y-%m') AS cohort_month, count(*) AS total_loans,
       count(*) FILTER (WHERE loan_status = 'Closed') AS closed_count,
       count(*) FILTER (WHERE loan_status = 'Active') AS active_count,
       count(*) FILTER (WHERE loan_status IN ('Defaulted', 'Overdue')) AS at_risk_count,
       CAST((20000 * count(*) FILTER (WHERE loan_status = 'Closed') + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS closure_rate_pct
FROM l GROUP BY 1 ORDER BY 1
