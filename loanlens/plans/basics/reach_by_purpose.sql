-- Distinct borrowers and institutions per purpose.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_purpose, count(DISTINCT customer_id) AS borrowers, count(DISTINCT institution_id) AS institutions
FROM l GROUP BY loan_purpose
