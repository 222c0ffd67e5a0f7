-- Loans per borrower employment type.
SELECT c.employment_type, count(*) AS loan_count
FROM tutorial_loans l JOIN tutorial_customers c ON l.customer_id = c.customer_id
GROUP BY c.employment_type ORDER BY loan_count DESC, c.employment_type
