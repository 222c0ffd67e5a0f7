-- Default rate of loans per disbursement year.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT year(disbursement_date) AS year, count(*) AS loans, count_if(loan_status = 'Defaulted') AS defaulted
      FROM l GROUP BY 1)
SELECT year, loans, defaulted, CASE WHEN loans <> 0 THEN CAST(sign(defaulted) * ((2 * abs(defaulted) * 10000 + loans) // (2 * loans)) AS DOUBLE) / 100 END AS default_rate_pct FROM g
