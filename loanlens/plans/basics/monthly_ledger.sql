-- Disbursements and defaults per month as one long table.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT strftime(disbursement_date, '%Y-%m') AS month, 'disbursed' AS event, count(*) AS loans, sum(CAST(loan_amount AS DECIMAL(18,2))) AS amount
FROM l GROUP BY 1
UNION ALL
SELECT strftime(default_date, '%Y-%m'), 'defaulted', count(*), sum(CAST(loan_amount AS DECIMAL(18,2)))
FROM l WHERE loan_status = 'Defaulted' AND default_date IS NOT NULL GROUP BY 1
