-- Loans per month and the percentage change from the previous listed month.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS disbursement_month, count(*) AS loans_disbursed
           FROM tutorial_loans GROUP BY 1),
p AS (SELECT *, lag(loans_disbursed) OVER (ORDER BY disbursement_month) AS prev_month_loans FROM g)
SELECT disbursement_month, loans_disbursed, prev_month_loans,
       CASE WHEN prev_month_loans > 0 THEN
         CAST(sign(loans_disbursed - prev_month_loans)
              * ((2 * abs(loans_disbursed - prev_month_loans) * 10000 + prev_month_loans) // (2 * prev_month_loans))
              AS DOUBLE) / 100 END AS mom_change_pct
FROM p ORDER BY disbursement_month
