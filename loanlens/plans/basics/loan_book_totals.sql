-- Counts, exact value and disbursement span of the whole book.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT count(*) AS loans, count(DISTINCT customer_id) AS borrowers, count(DISTINCT institution_id) AS institutions,
       sum(CAST(loan_amount AS DECIMAL(18,2))) AS total_amount, min(disbursement_date) AS first_disbursement, max(disbursement_date) AS last_disbursement
FROM l
