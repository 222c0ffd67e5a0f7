-- Defaults per month with a missing previous month as zero.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT strftime(default_date, '%Y-%m') AS month, count(*) AS defaults FROM l
      WHERE loan_status = 'Defaulted' AND default_date IS NOT NULL GROUP BY 1),
p AS (SELECT month, defaults, coalesce(lag(defaults) OVER (ORDER BY month), 0) AS previous_defaults FROM g)
SELECT month, defaults, previous_defaults, defaults - previous_defaults AS change FROM p
