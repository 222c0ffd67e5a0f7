-- Mean loan size in lakhs per status.
SELECT loan_status,
       CAST((2 * sum(loan_amount) * 100 + 100000 * count(*)) // (200000 * count(*)) AS DOUBLE) / 100
         AS avg_loan_amount_lakhs
FROM tutorial_loans GROUP BY loan_status ORDER BY avg_loan_amount_lakhs DESC, loan_status
