-- Distinct ids breaking each data rule, with the ten smallest.
WITH c AS (SELECT DISTINCT * FROM customers), l AS (SELECT DISTINCT * FROM loans),
rules AS (SELECT * FROM (VALUES
    (0, 'placement_out_of_range', 'institutions'), (1, 'score_out_of_range', 'customers'),
    (2, 'income_not_positive', 'customers'), (3, 'employment_missing', 'customers'),
    (4, 'repeated_customer_rows', 'customers'), (5, 'negative_amount', 'loans'),
    (6, 'maturity_before_disbursement', 'loans'), (7, 'disbursement_after_as_of', 'loans'),
    (8, 'application_not_before_disbursement', 'loans'), (9, 'amount_in_dollars', 'loans'),
    (10, 'repeated_loan_rows', 'loans')) v(o, rule_name, table_name)),
b AS (
    SELECT 'placement_out_of_range' AS rule_name, institution_id AS id FROM institutions
      WHERE NOT placement_rate BETWEEN 0 AND 100
    UNION SELECT 'score_out_of_range', customer_id FROM c WHERE NOT cibil_score BETWEEN 300 AND 900
    UNION SELECT 'income_not_positive', customer_id FROM c WHERE annual_income <= 0
    UNION SELECT 'employment_missing', customer_id FROM c WHERE employment_type IS NULL
    UNION SELECT 'repeated_customer_rows', customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1
    UNION SELECT 'negative_amount', loan_id FROM l WHERE loan_amount < 0
    UNION SELECT 'maturity_before_disbursement', loan_id FROM l WHERE maturity_date < disbursement_date
    UNION SELECT 'disbursement_after_as_of', loan_id FROM l WHERE disbursement_date > DATE '2024-07-15'
    UNION SELECT 'application_not_before_disbursement', loan_id FROM l WHERE application_date >= disbursement_date
    UNION SELECT 'amount_in_dollars', loan_id FROM l WHERE program_type = 'International'
    UNION SELECT 'repeated_loan_rows', loan_id FROM loans GROUP BY loan_id HAVING count(*) > 1),
g AS (SELECT rule_name, count(*) AS violations, list(id ORDER BY id)[1:10] AS sample_ids FROM b GROUP BY rule_name)
SELECT r.rule_name, r.table_name, coalesce(g.violations, 0) AS violations,
       coalesce(g.sample_ids, CAST([] AS BIGINT[])) AS sample_ids
FROM rules r LEFT JOIN g ON r.rule_name = g.rule_name ORDER BY r.o
