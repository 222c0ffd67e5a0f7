-- In each state, the two borrowers with the largest defaulted amounts.
WITH d AS (SELECT s.state_name, c.customer_id, c.full_name, CAST(sum(l.loan_amount) AS BIGINT) AS total_defaulted
           FROM tutorial_loans l
           JOIN tutorial_customers c ON l.customer_id = c.customer_id
           JOIN tutorial_cities ci ON c.city_id = ci.city_id
           JOIN tutorial_states s ON ci.state_id = s.state_id
           WHERE l.loan_status = 'Defaulted'
           GROUP BY s.state_name, c.customer_id, c.full_name),
r AS (SELECT *, row_number() OVER (PARTITION BY state_name ORDER BY total_defaulted DESC, customer_id) AS state_rank FROM d)
SELECT state_name, customer_id, full_name, total_defaulted, state_rank FROM r WHERE state_rank <= 2
ORDER BY state_name, state_rank
