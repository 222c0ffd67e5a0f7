-- Each loan with its borrower's name and income bracket.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers)
SELECT l.loan_id, l.customer_id, c.full_name, c.income_bracket, l.loan_amount
FROM l JOIN c ON l.customer_id = c.customer_id
