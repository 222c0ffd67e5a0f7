-- Defaulted crores per month of default and the exact running total.
WITH g AS (SELECT substr(default_date, 1, 7) AS default_month, sum(loan_amount) AS a
           FROM tutorial_loans WHERE loan_status = 'Defaulted' AND default_date IS NOT NULL GROUP BY 1),
c AS (SELECT *, sum(a) OVER (ORDER BY default_month) AS ca FROM g)
SELECT default_month,
       CAST((2 * a + 100000) // 200000 AS DOUBLE) / 100 AS monthly_defaulted_cr,
       CAST((2 * ca + 100000) // 200000 AS DOUBLE) / 100 AS cumulative_defaulted_cr
FROM c ORDER BY default_month
