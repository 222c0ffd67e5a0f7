-- Defaults per month of default against two listed months earlier.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT strftime(default_date, '%Y-%m') AS month, count(*) AS defaults FROM l
      WHERE loan_status = 'Defaulted' AND default_date IS NOT NULL GROUP BY 1)
SELECT month, defaults, lag(defaults, 2) OVER (ORDER BY month) AS defaults_two_months_earlier FROM g
