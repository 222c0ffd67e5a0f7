WITH l AS (
    SELECT DISTINCT loan_id, customer_id, loan_amount, disbursement_date FROM loans
    WHERE disbursement_date <= DATE '2024-07-15' AND year(disbursement_date) >= 2022
), c AS (
    SELECT DISTINCT customer_id, cibil_score, age, annual_income FROM customers
), banded AS (
    SELECT
        CASE WHEN year(disbursement_date) = 2022 THEN '' ELSE year(disbursement_date) || '-Q' || quarter(disbursement_date) END AS quarter,
        CASE WHEN cibil_score < 600 THEN 1 WHEN cibil_score <= 650 THEN 2 WHEN cibil_score <= 700 THEN 3
             WHEN cibil_score <= 750 THEN 4 WHEN cibil_score > 750 THEN 5 ELSE 0 END AS cibil_score,
        CASE WHEN age < 25 THEN 1 WHEN age <= 35 THEN 2 WHEN age <= 45 THEN 3
             WHEN age <= 60 THEN 4 WHEN age > 60 THEN 5 ELSE 0 END AS age,
        CASE WHEN annual_income < 300000 THEN 1 WHEN annual_income <= 600000 THEN 2
             WHEN annual_income <= 1200000 THEN 3 WHEN annual_income > 1200000 THEN 4 ELSE 0 END AS annual_income,
        CASE WHEN loan_amount < 300000 THEN 1 WHEN loan_amount <= 600000 THEN 2
             WHEN loan_amount > 600000 THEN 3 ELSE 0 END AS loan_amount
    FROM l JOIN c USING (customer_id)
), long AS (
    UNPIVOT banded ON cibil_score, age, annual_income, loan_amount INTO NAME feature VALUE band
), counts AS (
    SELECT feature, quarter, band, count(*) AS n FROM long GROUP BY ALL
), totals AS (
    SELECT feature, quarter, sum(n) AS loans FROM counts GROUP BY ALL
), grid AS (
    SELECT t.feature, t.quarter, t.loans, b.band
    FROM totals t JOIN (SELECT DISTINCT feature, band FROM counts) b USING (feature)
), shares AS (
    SELECT g.feature, g.quarter, g.band, g.loans, greatest(coalesce(n, 0) / g.loans, 0.0001) AS share
    FROM grid g LEFT JOIN counts USING (feature, quarter, band)
)
SELECT q.feature, q.quarter, any_value(q.loans)::BIGINT AS loans,
       sum((q.share - b.share) * ln(q.share / b.share)) AS stability_index
FROM shares q LEFT JOIN (SELECT * FROM shares WHERE quarter = '') b USING (feature, band)
WHERE q.quarter <> ''
GROUP BY ALL ORDER BY 1, 2
