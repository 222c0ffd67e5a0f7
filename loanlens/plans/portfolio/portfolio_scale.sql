-- Borrowers, loans, value in crores, mean size in lakhs (amounts in paise).
WITH l AS (SELECT DISTINCT * FROM loans),
a AS (SELECT count(DISTINCT customer_id) AS total_customers, count(*) AS total_loans,
             sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS v FROM l)
SELECT total_customers, total_loans,
       CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS portfolio_value_cr,
       CASE WHEN total_loans > 0 THEN
         CAST(sign(v) * ((2 * abs(v) + 100000 * total_loans) // (200000 * total_loans)) AS DOUBLE) / 100
       END AS avg_loan_size_lakh
FROM a
