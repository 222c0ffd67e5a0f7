-- Monthly value per programme and its running total.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT program_type, strftime(disbursement_date, '%Y-%m') AS month, sum(CAST(loan_amount AS DECIMAL(18,2))) AS amount FROM l GROUP BY 1, 2)
SELECT program_type, month, amount,
       sum(amount) OVER (PARTITION BY program_type ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM g
