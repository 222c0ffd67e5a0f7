-- Defaults per month of default, share of all defaults, previous listed month.
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT strftime(default_date, '%Y-%m') AS default_month, count(*) AS total_defaults
      FROM l WHERE default_date IS NOT NULL GROUP BY 1),
t AS (SELECT sum(total_defaults) AS n FROM m)
SELECT default_month, total_defaults,
       CAST((20000 * total_defaults + n) // (2 * n) AS DOUBLE) / 100 AS default_pct,
       lag(total_defaults) OVER (ORDER BY default_month) AS prev_month_defaults,
       total_defaults - lag(total_defaults) OVER (ORDER BY default_month) AS month_over_month_change
FROM m, t ORDER BY default_month
