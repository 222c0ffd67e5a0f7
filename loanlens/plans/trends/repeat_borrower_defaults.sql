-- Default rate of borrowers' first loans against their second and later loans.
WITH l AS (SELECT DISTINCT * FROM loans),
r AS (SELECT loan_status,
             row_number() OVER (PARTITION BY customer_id ORDER BY disbursement_date, loan_id) AS k
      FROM l),
g AS (SELECT CASE WHEN k = 1 THEN 'first loan' ELSE 'repeat loan' END AS loan_sequence,
             count(*) AS loans, count_if(loan_status = 'Defaulted') AS defaulted_loans
      FROM r GROUP BY 1)
SELECT loan_sequence, loans, defaulted_loans,
       CAST(sign(defaulted_loans) * ((2 * abs(defaulted_loans) * 10000 + loans) // (2 * loans)) AS DOUBLE) / 100
         AS default_rate_pct
FROM g
ORDER BY loan_sequence
