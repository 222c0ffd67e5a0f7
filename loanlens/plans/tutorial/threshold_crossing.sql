-- The first month whose running amount reaches 10 crore.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS crossing_month, CAST(sum(loan_amount) AS BIGINT) AS monthly_total
           FROM tutorial_loans GROUP BY 1),
c AS (SELECT *, CAST(sum(monthly_total) OVER (ORDER BY crossing_month) AS BIGINT) AS cumulative_total FROM g)
SELECT * FROM c WHERE cumulative_total >= 100000000 ORDER BY crossing_month LIMIT 1
