-- Defaulted crores per month of default, exact running total, mean survival days.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT strftime(default_date, '%Y-%m') AS default_month,
             sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS v,
             sum(default_date - disbursement_date) AS days, count(*) AS n
      FROM l WHERE loan_status = 'Defaulted' AND default_date IS NOT NULL GROUP BY 1),
c AS (SELECT *, sum(v) OVER (ORDER BY default_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cv FROM g)
SELECT default_month,
       CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS monthly_loss_cr,
       CAST(sign(cv) * ((2 * abs(cv) + 10000000) // 20000000) AS DOUBLE) / 100 AS cumulative_loss_cr,
       CAST(sign(days) * ((2 * abs(days) + n) // (2 * n)) AS DOUBLE) AS avg_survival_days
FROM c ORDER BY default_month
