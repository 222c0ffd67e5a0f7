-- Loans per month alongside the next listed month.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS disbursement_month, count(*) AS loans_disbursed
           FROM tutorial_loans GROUP BY 1)
SELECT disbursement_month, loans_disbursed,
       lead(loans_disbursed) OVER (ORDER BY disbursement_month) AS next_month_loans,
       lead(loans_disbursed) OVER (ORDER BY disbursement_month) - loans_disbursed AS change_to_next
FROM g ORDER BY disbursement_month
