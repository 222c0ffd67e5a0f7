-- Loans and exact value per disbursement month.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT strftime(disbursement_date, '%Y-%m') AS month, count(*) AS loans, sum(CAST(loan_amount AS DECIMAL(18,2))) AS amount FROM l GROUP BY 1
