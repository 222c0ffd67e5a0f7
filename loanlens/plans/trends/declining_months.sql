-- Months with fewer loans than the previous listed month.
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT strftime(disbursement_date, '%Y-%m') AS disbursement_month, count(*) AS loans_disbursed FROM l GROUP BY 1),
p AS (SELECT *, lag(loans_disbursed) OVER (ORDER BY disbursement_month) AS prev_month_loans FROM m)
SELECT disbursement_month, loans_disbursed, prev_month_loans, prev_month_loans - loans_disbursed AS decline
FROM p WHERE loans_disbursed < prev_month_loans ORDER BY disbursement_month
