-- Borrowers in the two (income bracket, city tier) segments with the worst default rate.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
b AS (SELECT l.customer_id, c.income_bracket, d.tier_classification, count(*) AS loan_count,
             count(*) FILTER (WHERE l.loan_status = 'Defaulted') AS defaulted_count
      FROM l JOIN c ON l.customer_id = c.customer_id JOIN dim_city d ON c.city_id = d.city_id
      GROUP BY 1, 2, 3),
s AS (SELECT income_bracket, tier_classification, sum(loan_count) AS n, sum(defaulted_count) AS d FROM b GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY CAST(d AS DOUBLE) / n DESC, income_bracket, tier_classification) AS segment_rank,
             CAST((20000 * d + n) // (2 * n) AS DOUBLE) / 100 AS segment_default_rate_pct FROM s)
SELECT b.income_bracket, b.tier_classification, r.segment_rank, r.segment_default_rate_pct,
       b.customer_id, b.loan_count, b.defaulted_count
FROM b JOIN r ON b.income_bracket = r.income_bracket AND b.tier_classification = r.tier_classification
WHERE r.segment_rank <= 2
