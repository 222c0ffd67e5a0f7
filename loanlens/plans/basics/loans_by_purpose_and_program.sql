-- Loans and exact value per purpose and programme.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_purpose, program_type, count(*) AS loans, sum(CAST(loan_amount AS DECIMAL(18,2))) AS total_amount FROM l
GROUP BY loan_purpose, program_type
