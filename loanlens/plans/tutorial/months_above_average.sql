-- Months whose loan count is above the mean month's.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS disbursement_month, count(*) AS loan_count FROM tutorial_loans GROUP BY 1)
SELECT disbursement_month, loan_count FROM g
WHERE loan_count > (SELECT avg(loan_count) FROM g) ORDER BY disbursement_month
