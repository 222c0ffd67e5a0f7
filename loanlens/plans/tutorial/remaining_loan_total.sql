-- Amount per month and the amount from that month to the end.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS disbursement_month, CAST(sum(loan_amount) AS BIGINT) AS monthly_amount
           FROM tutorial_loans GROUP BY 1)
SELECT disbursement_month, monthly_amount,
       CAST(sum(monthly_amount) OVER (ORDER BY disbursement_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS BIGINT)
         AS remaining_total
FROM g ORDER BY disbursement_month
