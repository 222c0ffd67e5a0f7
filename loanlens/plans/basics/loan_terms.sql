-- Yearly interest and term in days of each loan.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_id, loan_amount, interest_rate, loan_amount * interest_rate / 100 AS annual_interest,
       datediff('day', disbursement_date, maturity_date) AS term_days
FROM l
