-- Loans and crores per calendar quarter with the change on the previous listed quarter.
WITH l AS (SELECT DISTINCT * FROM loans),
q AS (SELECT CAST(date_trunc('quarter', disbursement_date) AS DATE) AS quarter_start, count(*) AS loans_disbursed,
             sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS v FROM l GROUP BY 1),
p AS (SELECT *, lag(loans_disbursed) OVER (ORDER BY quarter_start) AS prev_quarter_loans FROM q)
SELECT quarter_start, loans_disbursed,
       CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS amount_disbursed_cr,
       prev_quarter_loans,
       CASE WHEN prev_quarter_loans > 0 THEN
         CAST(sign(loans_disbursed - prev_quarter_loans)
              * ((2 * abs(loans_disbursed - prev_quarter_loans) * 10000 + prev_quarter_loans) // (2 * prev_quarter_loans))
              AS DOUBLE) / 100 END AS qoq_change_pct
FROM p ORDER BY quarter_start
