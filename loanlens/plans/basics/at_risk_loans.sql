-- Defaulted and overdue loans.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_id, customer_id, loan_status, loan_amount FROM l
WHERE loan_status IN ('Defaulted', 'Overdue')
