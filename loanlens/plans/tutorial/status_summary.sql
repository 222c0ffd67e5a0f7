-- Loans, total and average amount per status.
SELECT loan_status, count(*) AS loan_count, CAST(sum(loan_amount) AS BIGINT) AS total_amount,
       CAST((2 * sum(loan_amount) * 100 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_amount
FROM tutorial_loans GROUP BY loan_status ORDER BY loan_count DESC, loan_status
