-- Mean interest rate per programme, two places, halves away from zero.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT program_type, sum(CAST(round(interest_rate * 100) AS HUGEINT)) AS s, count(*) AS loans FROM l GROUP BY 1)
SELECT program_type, loans, CAST(sign(s) * ((2 * abs(s) + loans) // (2 * loans)) AS DOUBLE) / 100 AS avg_interest_rate FROM g
