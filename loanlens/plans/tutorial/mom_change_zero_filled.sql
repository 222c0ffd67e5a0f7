-- Month-over-month change with a missing previous month counted as zero.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS disbursement_month, count(*) AS loans_disbursed
           FROM tutorial_loans GROUP BY 1)
SELECT disbursement_month, loans_disbursed,
       coalesce(lag(loans_disbursed) OVER (ORDER BY disbursement_month), 0) AS prev_month_loans,
       loans_disbursed - coalesce(lag(loans_disbursed) OVER (ORDER BY disbursement_month), 0) AS mom_change
FROM g ORDER BY disbursement_month
