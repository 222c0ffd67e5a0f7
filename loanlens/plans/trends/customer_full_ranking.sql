-- Every borrower ranked by exact total borrowing, ties by lower id.
WITH l AS (SELECT DISTINCT * FROM loans),
t AS (SELECT customer_id, sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS paise, count(*) AS loan_count
      FROM l GROUP BY customer_id)
SELECT customer_id, CAST(paise AS DOUBLE) / 100 AS total_loan_amount, loan_count,
       row_number() OVER (ORDER BY paise DESC, customer_id) AS rank_position
FROM t
