-- Every defaulted loan with its borrower's name, largest first.
SELECT l.loan_id, l.customer_id, c.full_name, l.loan_amount, l.disbursement_date
FROM tutorial_loans l JOIN tutorial_customers c ON l.customer_id = c.customer_id
WHERE l.loan_status = 'Defaulted'
ORDER BY l.loan_amount DESC, l.loan_id
