-- Borrowers with at least one defaulted loan.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers)
SELECT customer_id, full_name, cibil_score FROM c
WHERE customer_id IN (SELECT customer_id FROM l WHERE loan_status = 'Defaulted')
