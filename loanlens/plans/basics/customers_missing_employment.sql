-- Borrowers with an income but no employment type.
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT customer_id, customer_since, annual_income FROM c
WHERE employment_type IS NULL AND annual_income IS NOT NULL
