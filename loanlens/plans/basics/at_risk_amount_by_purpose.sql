-- Exact defaulted and overdue value per purpose.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_purpose,
       coalesce(sum(CASE WHEN loan_status = 'Defaulted' THEN CAST(loan_amount AS DECIMAL(18,2)) END), 0) AS defaulted_amount,
       coalesce(sum(CASE WHEN loan_status = 'Overdue' THEN CAST(loan_amount AS DECIMAL(18,2)) END), 0) AS overdue_amount
FROM l GROUP BY loan_purpose
