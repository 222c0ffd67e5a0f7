-- Loans and defaults per weekday of disbursement, Monday 0.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT isodow(disbursement_date) - 1 AS weekday, count(*) AS loans, count_if(loan_status = 'Defaulted') AS defaulted,
       isodow(disbursement_date) - 1 = 5 AS is_saturday
FROM l GROUP BY 1
