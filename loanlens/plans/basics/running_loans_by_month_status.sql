-- Loans per month and status with the running loans to the month.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT strftime(disbursement_date, '%Y-%m') AS month, loan_status, count(*) AS loans FROM l GROUP BY 1, 2)
SELECT month, loan_status, loans, sum(loans) OVER (ORDER BY month) AS running_loans FROM g
