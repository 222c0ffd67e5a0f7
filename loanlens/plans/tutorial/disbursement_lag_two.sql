-- Loans per month against two listed months earlier.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS disbursement_month, count(*) AS loans_disbursed
           FROM tutorial_loans GROUP BY 1)
SELECT disbursement_month, loans_disbursed,
       lag(loans_disbursed, 2) OVER (ORDER BY disbursement_month) AS two_back_loans,
       loans_disbursed - lag(loans_disbursed, 2) OVER (ORDER BY disbursement_month) AS change_vs_two_back
FROM g ORDER BY disbursement_month
