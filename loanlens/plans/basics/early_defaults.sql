-- Loans defaulted in the 180 days after disbursement; an earlier default date is a fault, not an early default.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_id, disbursement_date, default_date, CAST(disbursement_date + INTERVAL 180 DAY AS DATE) AS deadline
FROM l WHERE loan_status = 'Defaulted' AND default_date BETWEEN disbursement_date AND CAST(disbursement_date + INTERVAL 180 DAY AS DATE)
