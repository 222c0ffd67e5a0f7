-- Amount per disbursement day and the running total.
WITH g AS (SELECT CAST(disbursement_date AS DATE) AS disbursement_date, CAST(sum(loan_amount) AS BIGINT) AS period_total
           FROM tutorial_loans GROUP BY 1)
SELECT disbursement_date, period_total,
       CAST(sum(period_total) OVER (ORDER BY disbursement_date) AS BIGINT) AS cumulative_total
FROM g ORDER BY disbursement_date
