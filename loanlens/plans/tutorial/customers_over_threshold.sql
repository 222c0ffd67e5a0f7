-- Borrowers whose total borrowing exceeds one lakh.
SELECT customer_id, CAST(sum(loan_amount) AS BIGINT) AS total
FROM tutorial_loans GROUP BY customer_id HAVING sum(loan_amount) > 100000
