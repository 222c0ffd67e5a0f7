-- Loan count, status count and borrower count; copies count once.
SELECT count(DISTINCT loan_id) AS total_loans,
       count(DISTINCT loan_status) AS status_types,
       count(DISTINCT customer_id) AS unique_customers
FROM loans
