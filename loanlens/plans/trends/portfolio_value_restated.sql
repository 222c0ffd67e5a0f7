-- Portfolio value as stored and with International (dollar) amounts restated in rupees at 83.
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT *, CAST(round(loan_amount * 100) AS HUGEINT) AS paise,
             CASE WHEN program_type = 'International' THEN 83 ELSE 1 END AS k FROM l),
a AS (SELECT count(*) AS total_loans, count_if(program_type = 'International') AS international_loans,
             count_if(loan_amount < 0) AS negative_principal_loans,
             sum(paise) AS v, sum(paise * k) AS w,
             sum(CASE WHEN loan_status IN ('Defaulted', 'Overdue') THEN paise * k END) AS r
      FROM m)
SELECT total_loans, international_loans, negative_principal_loans,
       CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS value_as_stored_cr,
       CAST(sign(w) * ((2 * abs(w) + 10000000) // 20000000) AS DOUBLE) / 100 AS value_in_rupees_cr,
       CASE WHEN total_loans > 0 THEN
         CAST(sign(coalesce(r, 0)) * ((2 * abs(coalesce(r, 0)) + 10000000) // 20000000) AS DOUBLE) / 100
       END AS at_risk_value_in_rupees_cr
FROM a
