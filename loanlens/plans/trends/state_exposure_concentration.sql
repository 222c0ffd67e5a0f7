-- Each state's share of exposure and default rate, with the Herfindahl index of exposure across states.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
j AS (SELECT s.state_name, l.loan_status, CAST(round(l.loan_amount * 100) AS HUGEINT) AS p
      FROM l JOIN c ON l.customer_id = c.customer_id
      JOIN dim_city ci ON c.city_id = ci.city_id JOIN dim_state s ON ci.state_id = s.state_id),
g AS (SELECT state_name, count(*) AS loans, count_if(loan_status = 'Defaulted') AS defaulted_loans, sum(p) AS p
      FROM j GROUP BY state_name),
t AS (SELECT *, sum(p) OVER () AS tp, sum(p * p) OVER () AS sq FROM g),
x AS (SELECT *, p * 100 AS share_num, sq * 10000 AS hhi_num, tp * tp AS hhi_den FROM t)
SELECT state_name, loans, defaulted_loans,
       CAST(sign(defaulted_loans) * ((2 * abs(defaulted_loans) * 10000 + loans) // (2 * loans)) AS DOUBLE) / 100
         AS default_rate_pct,
       CAST(sign(p) * ((2 * abs(p) + 10000000) // 20000000) AS DOUBLE) / 100 AS exposure_cr,
       CASE WHEN tp <> 0 THEN CAST(sign(share_num) * ((2 * abs(share_num) * 100 + tp) // (2 * tp)) AS DOUBLE) / 100 END
         AS exposure_share_pct,
       CASE WHEN hhi_den <> 0 THEN
         CAST(sign(hhi_num) * ((2 * abs(hhi_num) * 100 + hhi_den) // (2 * hhi_den)) AS DOUBLE) / 100 END AS hhi
FROM x
ORDER BY exposure_share_pct DESC, state_name
