-- Loans per whole years from disbursement to maturity.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT CAST(floor(datediff('day', disbursement_date, maturity_date) / 365) AS BIGINT) AS term_years, count(*) AS loans
FROM l GROUP BY 1
