-- First and latest loan per borrower by disbursement date.
WITH l AS (SELECT customer_id, loan_id, CAST(disbursement_date AS DATE) AS d FROM tutorial_loans)
SELECT customer_id,
       arg_min(loan_id, (d, loan_id)) AS first_loan_id, min(d) AS first_disbursement_date,
       arg_max(loan_id, (d, loan_id)) AS last_loan_id, max(d) AS last_disbursement_date,
       count(*) AS loan_count
FROM l GROUP BY customer_id
