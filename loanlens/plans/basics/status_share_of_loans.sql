-- Loans per status and percentage of all loans.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT loan_status, count(*) AS loans FROM l GROUP BY loan_status)
SELECT loan_status, loans, CASE WHEN (SELECT count(*) FROM l) <> 0 THEN CAST(sign(loans) * ((2 * abs(loans) * 10000 + (SELECT count(*) FROM l)) // (2 * (SELECT count(*) FROM l))) AS DOUBLE) / 100 END AS share_pct FROM g
