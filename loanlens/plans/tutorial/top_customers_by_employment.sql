-- The three largest borrowers within each employment type.
WITH t AS (SELECT c.customer_id, c.full_name, c.employment_type, CAST(sum(l.loan_amount) AS BIGINT) AS total_loan_amount
           FROM tutorial_customers c JOIN tutorial_loans l ON l.customer_id = c.customer_id
           GROUP BY c.customer_id, c.full_name, c.employment_type),
r AS (SELECT *, row_number() OVER (PARTITION BY employment_type ORDER BY total_loan_amount DESC, customer_id)
             AS rank_position FROM t)
SELECT employment_type, customer_id, full_name, total_loan_amount, rank_position FROM r
WHERE rank_position <= 3 ORDER BY employment_type, rank_position
