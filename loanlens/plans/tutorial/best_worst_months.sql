-- Per loan type, the months with the largest and smallest amount disbursed.
WITH g AS (SELECT loan_type, substr(disbursement_date, 1, 7) AS m, CAST(sum(loan_amount) AS BIGINT) AS a
           FROM tutorial_loans GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY loan_type ORDER BY a DESC, m) AS rb,
               row_number() OVER (PARTITION BY loan_type ORDER BY a, m) AS rw FROM g)
SELECT x.loan_type, x.m AS best_month, x.a AS best_amount, y.m AS worst_month, y.a AS worst_amount
FROM b x JOIN b y ON x.loan_type = y.loan_type AND x.rb = 1 AND y.rw = 1
