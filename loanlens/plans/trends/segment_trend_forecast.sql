-- A least-squares line per loan purpose over all months of the book, zeros included, six months ahead.
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT DISTINCT year(disbursement_date) * 12 + month(disbursement_date) - 1 AS i FROM l),
s AS (SELECT DISTINCT loan_purpose AS segment FROM l),
c AS (SELECT loan_purpose AS segment, year(disbursement_date) * 12 + month(disbursement_date) - 1 AS i, count(*) AS y FROM l GROUP BY 1, 2),
p AS (SELECT s.segment, m.i - (SELECT min(i) FROM m) AS t, coalesce(y, 0) AS y
      FROM s CROSS JOIN m LEFT JOIN c ON c.segment IS NOT DISTINCT FROM s.segment AND c.i = m.i),
f AS (SELECT segment, count(*) AS n, sum(t) AS st, sum(y) AS sy, sum(t * t) AS stt, sum(t * y) AS sty, max(t) AS last_t FROM p GROUP BY 1),
g AS (SELECT *, CAST(n * sty - st * sy AS DOUBLE) / CAST(n * stt - st * st AS DOUBLE) AS slope,
             CAST(sy * stt - st * sty AS DOUBLE) / CAST(n * stt - st * st AS DOUBLE) AS intercept FROM f),
h AS (SELECT *, (SELECT min(i) FROM m) AS first_i, unnest(range(last_t + 1, last_t + 7)) AS k FROM g)
SELECT segment, printf('%04d-%02d', CAST((first_i + k) // 12 AS INTEGER), CAST((first_i + k) % 12 + 1 AS INTEGER)) AS forecast_month,
       CAST(k AS BIGINT) AS month_index, intercept + slope * k AS forecast_loans, slope, intercept
FROM h
