-- Borrowers above the mean borrower total, the twenty largest.
WITH t AS (SELECT c.customer_id, c.full_name, CAST(sum(l.loan_amount) AS BIGINT) AS total_loan_amount
           FROM tutorial_customers c JOIN tutorial_loans l ON l.customer_id = c.customer_id
           GROUP BY c.customer_id, c.full_name)
SELECT customer_id, full_name, total_loan_amount,
       CAST((2 * total_loan_amount + 100000) // 200000 AS DOUBLE) / 100 AS total_amount_cr
FROM t WHERE total_loan_amount > (SELECT avg(total_loan_amount) FROM t)
ORDER BY total_loan_amount DESC, customer_id LIMIT 20
