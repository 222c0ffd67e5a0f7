-- Default rate and lift for each value of six suspected drivers.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
j AS (SELECT d.city_name, d.tier_classification, i.institution_type, c.campaign_flag,
             dayname(l.disbursement_date) AS weekday, l.loan_purpose, l.loan_status
      FROM l JOIN c ON l.customer_id = c.customer_id JOIN dim_city d ON c.city_id = d.city_id
      JOIN institutions i ON l.institution_id = i.institution_id),
u AS (SELECT 'city' AS driver, city_name AS driver_value, loan_status FROM j
      UNION ALL SELECT 'tier', tier_classification, loan_status FROM j
      UNION ALL SELECT 'institution_type', institution_type, loan_status FROM j
      UNION ALL SELECT 'campaign', campaign_flag, loan_status FROM j
      UNION ALL SELECT 'weekday', weekday, loan_status FROM j
      UNION ALL SELECT 'loan_purpose', loan_purpose, loan_status FROM j),
g AS (SELECT driver, driver_value, count(*) AS total_loans,
             count(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_loans FROM u GROUP BY 1, 2),
o AS (SELECT count(*) AS t, count(*) FILTER (WHERE loan_status = 'Defaulted') AS d FROM j)
SELECT driver, driver_value, total_loans, defaulted_loans,
       CAST((20000 * defaulted_loans + total_loans) // (2 * total_loans) AS DOUBLE) / 100 AS default_rate_pct,
       CASE WHEN d > 0 THEN
         CAST((2 * CAST(defaulted_loans AS HUGEINT) * t * 100 + total_loans * d) // (2 * total_loans * d) AS DOUBLE) / 100
       END AS lift
FROM g, o ORDER BY driver, driver_value NULLS FIRST
