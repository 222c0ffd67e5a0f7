-- Every borrower's rank and dense rank by total within employment type and bracket.
WITH t AS (SELECT c.customer_id, c.employment_type, c.income_bracket, CAST(sum(l.loan_amount) AS BIGINT) AS total_loan_amount
           FROM tutorial_customers c JOIN tutorial_loans l ON l.customer_id = c.customer_id
           GROUP BY c.customer_id, c.employment_type, c.income_bracket)
SELECT employment_type, income_bracket, customer_id, total_loan_amount,
       rank() OVER (PARTITION BY employment_type, income_bracket ORDER BY total_loan_amount DESC) AS amount_rank,
       dense_rank() OVER (PARTITION BY employment_type, income_bracket ORDER BY total_loan_amount DESC) AS amount_dense_rank
FROM t
