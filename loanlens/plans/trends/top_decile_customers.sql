-- Borrowers at or above the interpolated 90th percentile of borrower totals.
WITH l AS (SELECT DISTINCT * FROM loans),
t AS (SELECT customer_id, CAST(sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_loan_amount
      FROM l GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY total_loan_amount, customer_id) - 1 AS pos FROM t),
n AS (SELECT count(*) AS n FROM t),
p AS (SELECT ((n - 1) * 9) // 10 AS lo_pos, ((n - 1) * 9) % 10 AS rem FROM n),
e AS (SELECT (SELECT total_loan_amount FROM r, p WHERE r.pos = p.lo_pos) AS lo,
             (SELECT total_loan_amount FROM r, p WHERE r.pos = p.lo_pos + CASE WHEN p.rem > 0 THEN 1 ELSE 0 END) AS hi,
             (SELECT CAST(rem AS DOUBLE) / 10 FROM p) AS frac),
c AS (SELECT lo + (hi - lo) * frac AS cut FROM e)
SELECT customer_id, total_loan_amount, cut AS cut_value FROM t, c WHERE total_loan_amount >= cut
