-- Defaulted loans of the international programme.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_id, customer_id, loan_amount FROM l
WHERE loan_status = 'Defaulted' AND program_type = 'International'
