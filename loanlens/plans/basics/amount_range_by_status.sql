-- Smallest and largest loan, first and last disbursement per status.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_status, min(loan_amount) AS smallest, max(loan_amount) AS largest,
       min(disbursement_date) AS first_disbursement, max(disbursement_date) AS last_disbursement
FROM l GROUP BY loan_status
