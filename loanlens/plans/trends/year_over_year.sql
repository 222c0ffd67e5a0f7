-- Each month of a gap-free run against the same month a year earlier.
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT year(disbursement_date) * 12 + month(disbursement_date) - 1 AS i, count(*) AS c FROM l GROUP BY 1),
s AS (SELECT unnest(range((SELECT min(i) FROM m), (SELECT max(i) FROM m) + 1)) AS i),
f AS (SELECT s.i, coalesce(m.c, 0) AS loans_disbursed FROM s LEFT JOIN m ON s.i = m.i),
y AS (SELECT a.i, a.loans_disbursed, b.loans_disbursed AS same_month_last_year FROM f a LEFT JOIN f b ON b.i = a.i - 12)
SELECT printf('%04d-%02d', i // 12, i % 12 + 1) AS disbursement_month, loans_disbursed, same_month_last_year,
       CASE WHEN same_month_last_year > 0 THEN
         CAST(sign(loans_disbursed - same_month_last_year)
              * ((2 * abs(loans_disbursed - same_month_last_year) * 10000 + same_month_last_year) // (2 * same_month_last_year))
              AS DOUBLE) / 100 END AS yoy_change_pct
FROM y ORDER BY i
