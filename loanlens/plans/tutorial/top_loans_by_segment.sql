-- The three largest loans within each income bracket.
WITH j AS (SELECT c.income_bracket, l.loan_id, l.customer_id, l.loan_amount
           FROM tutorial_loans l JOIN tutorial_customers c ON l.customer_id = c.customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY income_bracket ORDER BY loan_amount DESC, loan_id) AS segment_rank FROM j)
SELECT income_bracket, loan_id, customer_id, loan_amount, segment_rank FROM r WHERE segment_rank <= 3
ORDER BY income_bracket, segment_rank
