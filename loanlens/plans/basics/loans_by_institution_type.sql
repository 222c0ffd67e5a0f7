-- Loans and value in crores per institution type.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT i.institution_type, count(*) AS loans, sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS v
      FROM l JOIN institutions i ON l.institution_id = i.institution_id GROUP BY i.institution_type)
SELECT institution_type, loans, CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS amount_cr FROM g
