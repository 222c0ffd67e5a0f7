-- Least-squares line of monthly loans on calendar month, six months ahead.
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT year(disbursement_date) * 12 + month(disbursement_date) - 1 AS i, count(*) AS y FROM l GROUP BY 1),
p AS (SELECT i - (SELECT min(i) FROM m) AS t, y FROM m),
s AS (SELECT CAST(count(*) AS HUGEINT) AS n, CAST(sum(t) AS HUGEINT) AS st, CAST(sum(y) AS HUGEINT) AS sy,
             CAST(sum(t * t) AS HUGEINT) AS stt, CAST(sum(t * y) AS HUGEINT) AS sty, max(t) AS last_t,
             (SELECT min(i) FROM m) AS first_i FROM p),
f AS (SELECT *, n * stt - st * st AS den FROM s),
c AS (SELECT CASE WHEN den <> 0 THEN CAST(n * sty - st * sy AS DOUBLE) / CAST(den AS DOUBLE) END AS slope,
             CASE WHEN den <> 0 THEN CAST(sy * stt - st * sty AS DOUBLE) / CAST(den AS DOUBLE) END AS intercept,
             last_t, first_i FROM f),
h AS (SELECT *, unnest(range(last_t + 1, last_t + 7)) AS month_index FROM c)
SELECT printf('%04d-%02d', (first_i + month_index) // 12, (first_i + month_index) % 12 + 1) AS forecast_month,
       CAST(month_index AS BIGINT) AS month_index, intercept + slope * month_index AS forecast_loans, slope, intercept
FROM h ORDER BY month_index
