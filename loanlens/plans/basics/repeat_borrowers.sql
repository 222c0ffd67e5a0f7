-- Borrowers with two or more loans.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT customer_id, count(*) AS loans, sum(CAST(loan_amount AS DECIMAL(18,2))) AS total_borrowed FROM l
GROUP BY customer_id HAVING count(*) >= 2
