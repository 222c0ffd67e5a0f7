-- Loans, borrowers and value per region and city tier.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT s.region, ci.tier_classification, count(*) AS loans, count(DISTINCT l.customer_id) AS borrowers, sum(CAST(round(loan_amount * 100) AS HUGEINT)) AS v
      FROM l JOIN c ON l.customer_id = c.customer_id JOIN dim_city ci ON c.city_id = ci.city_id
      JOIN dim_state s ON ci.state_id = s.state_id GROUP BY s.region, ci.tier_classification)
SELECT region, tier_classification, loans, borrowers, CAST(sign(v) * ((2 * abs(v) + 10000000) // 20000000) AS DOUBLE) / 100 AS amount_cr FROM g
