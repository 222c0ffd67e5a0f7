-- Default rate by the borrower's total borrowing as a multiple of annual income.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
p AS (SELECT customer_id, count(*) AS n, count_if(loan_status = 'Defaulted') AS d,
             sum(CAST(loan_amount AS DECIMAL(18, 2))) AS total
      FROM l GROUP BY customer_id),
j AS (SELECT p.*, CAST(c.annual_income AS DECIMAL(18, 2)) AS income FROM p JOIN c ON p.customer_id = c.customer_id),
b AS (SELECT n, d, CASE WHEN income IS NULL OR income <= 0 THEN 'no income'
                        WHEN total < income THEN '<1x'
                        WHEN total < income * 2 THEN '1x-2x'
                        WHEN total < income * 3 THEN '2x-3x'
                        ELSE '3x+' END AS dti_band
      FROM j),
g AS (SELECT dti_band, count(*) AS borrowers, sum(n) AS loans, sum(d) AS defaulted_loans FROM b GROUP BY dti_band)
SELECT dti_band, borrowers, loans, defaulted_loans,
       CAST(sign(defaulted_loans) * ((2 * abs(defaulted_loans) * 10000 + loans) // (2 * loans)) AS DOUBLE) / 100
         AS default_rate_pct
FROM g
ORDER BY CASE dti_band WHEN '<1x' THEN 0 WHEN '1x-2x' THEN 1 WHEN '2x-3x' THEN 2 WHEN '3x+' THEN 3 ELSE 4 END
