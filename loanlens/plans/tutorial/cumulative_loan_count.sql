-- Loans per month and the running count.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS disbursement_month, count(*) AS monthly_loan_count
           FROM tutorial_loans GROUP BY 1)
SELECT disbursement_month, monthly_loan_count,
       CAST(sum(monthly_loan_count) OVER (ORDER BY disbursement_month) AS BIGINT) AS cumulative_loan_count
FROM g ORDER BY disbursement_month
