-- Loans per month with the previous listed month and the change.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS disbursement_month, count(*) AS loans_disbursed
           FROM tutorial_loans GROUP BY 1)
SELECT disbursement_month, loans_disbursed,
       lag(loans_disbursed) OVER (ORDER BY disbursement_month) AS prev_month_loans,
       loans_disbursed - lag(loans_disbursed) OVER (ORDER BY disbursement_month) AS mom_change
FROM g ORDER BY disbursement_month
