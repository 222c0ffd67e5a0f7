-- Loans strictly above the mean loan amount.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_id, customer_id, loan_amount FROM l
WHERE CAST(loan_amount AS DECIMAL(18,2)) * (SELECT count(*) FROM l) > (SELECT sum(CAST(loan_amount AS DECIMAL(18,2))) FROM l)
