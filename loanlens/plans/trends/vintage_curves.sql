-- Cumulative default rate of each monthly disbursement cohort at each month on book.
WITH l AS (SELECT DISTINCT * FROM loans),
d AS (SELECT year(disbursement_date) * 12 + month(disbursement_date) - 1 AS c,
             CASE WHEN loan_status = 'Defaulted' AND default_date IS NOT NULL
                  THEN year(default_date) * 12 + month(default_date) - 1 END AS dm
      FROM l),
s AS (SELECT c, count(*) AS loans FROM d GROUP BY c),
e AS (SELECT greatest(max(c), max(dm)) AS last FROM d),
bm AS (SELECT c, greatest(dm - c, 0) AS mob, count(*) AS k FROM d WHERE dm IS NOT NULL GROUP BY 1, 2),
g AS (SELECT s.c, s.loans, unnest(range(0, e.last - s.c + 1)) AS mob FROM s, e),
j AS (SELECT g.c, g.mob, g.loans, coalesce(bm.k, 0) AS k FROM g LEFT JOIN bm ON g.c = bm.c AND g.mob = bm.mob),
r AS (SELECT c, mob, loans, k,
             sum(k) OVER (PARTITION BY c ORDER BY mob ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM j)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, mob AS months_on_book, loans,
       k AS defaults_in_month, cum AS cumulative_defaults,
       CAST(sign(cum) * ((2 * abs(cum) * 10000 + loans) // (2 * loans)) AS DOUBLE) / 100 AS cumulative_default_rate_pct
FROM r
