-- Exact total, mean amount and mean rate per purpose.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_purpose, sum(CAST(loan_amount AS DECIMAL(18,2))) AS total_amount, avg(loan_amount) AS avg_amount, avg(interest_rate) AS avg_interest_rate
FROM l GROUP BY loan_purpose
