-- In each state, the three borrowers with the largest total borrowing.
WITH t AS (SELECT customer_id, CAST(sum(loan_amount) AS BIGINT) AS total_loan_amount
           FROM tutorial_loans GROUP BY customer_id),
d AS (SELECT s.state_name, c.customer_id, c.full_name, t.total_loan_amount
      FROM t
      JOIN tutorial_customers c ON t.customer_id = c.customer_id
      JOIN tutorial_cities ci ON c.city_id = ci.city_id
      JOIN tutorial_states s ON ci.state_id = s.state_id),
r AS (SELECT *, row_number() OVER (PARTITION BY state_name ORDER BY total_loan_amount DESC, customer_id) AS state_rank FROM d)
SELECT state_name, customer_id, full_name, total_loan_amount, state_rank FROM r WHERE state_rank <= 3
ORDER BY state_name, state_rank
