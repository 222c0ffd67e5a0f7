-- Dated defaults and mean days to default per purpose.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_purpose, count(*) AS defaults, avg(datediff('day', disbursement_date, default_date)) AS avg_days_to_default
FROM l WHERE loan_status = 'Defaulted' AND default_date IS NOT NULL GROUP BY 1
