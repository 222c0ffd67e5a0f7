-- Distinct borrowers and defaulting borrowers per institution.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT institution_id, count(DISTINCT customer_id) AS borrowers,
       count(DISTINCT CASE WHEN loan_status = 'Defaulted' THEN customer_id END) AS defaulting_borrowers
FROM l GROUP BY institution_id
