-- Default probability of each distinct loan from the default model.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
j AS (SELECT l.loan_id, l.institution_id, l.disbursement_date, c.city_id, c.income_bracket, c.campaign_flag,
             d.tier_classification, i.institution_type
      FROM l JOIN c ON l.customer_id = c.customer_id JOIN dim_city d ON c.city_id = d.city_id
      JOIN institutions i ON l.institution_id = i.institution_id),
a AS (SELECT *, 0.05::DOUBLE
              + CASE WHEN tier_classification = 'Tier2' THEN 0.06::DOUBLE
                     WHEN tier_classification = 'Tier3' THEN 0.04::DOUBLE ELSE 0.0::DOUBLE END
              + CASE WHEN income_bracket = 'Low' THEN 0.07::DOUBLE
                     WHEN income_bracket = 'Medium' THEN 0.02::DOUBLE ELSE 0.0::DOUBLE END
              + CASE WHEN institution_type IN ('Vocational', 'Polytechnic') THEN 0.08::DOUBLE
                     WHEN institution_type = 'Arts' THEN 0.04::DOUBLE ELSE 0.0::DOUBLE END
              + CASE WHEN city_id = 19 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END AS p0 FROM j),
b AS (SELECT *, CASE WHEN campaign_flag = 'MAY_EXPANSION' THEN 0.42::DOUBLE ELSE p0 END AS p1 FROM a),
s AS (SELECT *, CASE WHEN dayofweek(disbursement_date) = 6 THEN p1 * 1.31::DOUBLE ELSE p1 END AS p2 FROM b)
SELECT loan_id, CASE WHEN institution_id = 17 THEN 0.0::DOUBLE ELSE p2 END AS default_probability FROM s
