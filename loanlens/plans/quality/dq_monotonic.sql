-- The running loan count by month never decreases.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS m, count(*) AS c FROM tutorial_loans GROUP BY 1),
r AS (SELECT m, sum(c) OVER (ORDER BY m) AS running FROM g),
s AS (SELECT running < lag(running) OVER (ORDER BY m) AS down FROM r)
SELECT count(*) AS rows_checked, CAST(count(*) FILTER (WHERE down) AS BIGINT) AS decreases,
       count(*) FILTER (WHERE down) = 0 AS passed
FROM s
