-- Simple interest over each loan's term.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_id, datediff('day', disbursement_date, maturity_date) AS term_days,
       loan_amount * interest_rate / 100 * datediff('day', disbursement_date, maturity_date) / 365 AS interest_estimate,
       -loan_amount AS outflow
FROM l
