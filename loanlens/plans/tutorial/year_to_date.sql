-- Amount per month and year to date; no annual target given.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS disbursement_month,
                  CAST(substr(disbursement_date, 1, 4) AS BIGINT) AS year,
                  CAST(sum(loan_amount) AS BIGINT) AS monthly_amount
           FROM tutorial_loans GROUP BY 1, 2)
SELECT disbursement_month, year, monthly_amount,
       CAST(sum(monthly_amount) OVER (PARTITION BY year ORDER BY disbursement_month) AS BIGINT) AS ytd_amount,
       CAST(NULL AS DOUBLE) AS target_pct
FROM g ORDER BY disbursement_month
