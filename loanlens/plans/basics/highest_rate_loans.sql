-- Ten loans with the highest interest rate.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_id, interest_rate, loan_amount FROM l ORDER BY interest_rate DESC, loan_id LIMIT 10
