-- The ten largest defaulted loans with borrower name and employment type.
SELECT c.full_name, c.employment_type, l.loan_amount, l.loan_status
FROM tutorial_loans l JOIN tutorial_customers c ON l.customer_id = c.customer_id
WHERE l.loan_status = 'Defaulted'
ORDER BY l.loan_amount DESC, l.loan_id LIMIT 10
