-- Top fifteen borrowers by total with rank positions.
WITH t AS (SELECT c.customer_id, c.full_name, CAST(sum(l.loan_amount) AS BIGINT) AS total_loan_amount
           FROM tutorial_customers c JOIN tutorial_loans l ON l.customer_id = c.customer_id
           GROUP BY c.customer_id, c.full_name),
r AS (SELECT *, row_number() OVER (ORDER BY total_loan_amount DESC, customer_id) AS rank_position FROM t)
SELECT customer_id, full_name, total_loan_amount, rank_position FROM r WHERE rank_position <= 15
ORDER BY rank_position
