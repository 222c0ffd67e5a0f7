-- Loans per year beside the next listed year's.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT year(disbursement_date) AS year, count(*) AS loans FROM l GROUP BY 1)
SELECT year, loans, lead(loans) OVER (ORDER BY year) AS next_year_loans FROM g
