-- Loans, borrowers (twice), loan range and borrowers with a default.
SELECT count(DISTINCT loan_id) AS total_loans,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT customer_id) AS customers_with_loans,
       min(loan_amount) AS min_loan,
       max(loan_amount) AS max_loan,
       count(DISTINCT CASE WHEN loan_status = 'Defaulted' THEN customer_id END) AS customers_with_defaults
FROM loans
