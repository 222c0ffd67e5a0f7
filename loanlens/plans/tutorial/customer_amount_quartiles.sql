-- All borrowers in four equal-count groups, largest totals first.
WITH t AS (SELECT c.customer_id, CAST(sum(l.loan_amount) AS BIGINT) AS total_loan_amount
           FROM tutorial_customers c JOIN tutorial_loans l ON l.customer_id = c.customer_id
           GROUP BY c.customer_id)
SELECT customer_id, total_loan_amount,
       ntile(4) OVER (ORDER BY total_loan_amount DESC, customer_id) AS quartile
FROM t
