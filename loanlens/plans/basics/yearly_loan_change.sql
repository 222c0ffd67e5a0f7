-- Loans per year, the previous listed year's count and the change.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT year(disbursement_date) AS year, count(*) AS loans FROM l GROUP BY 1),
p AS (SELECT year, loans, lag(loans) OVER (ORDER BY year) AS previous_loans FROM g)
SELECT year, loans, previous_loans, loans - previous_loans AS change FROM p
