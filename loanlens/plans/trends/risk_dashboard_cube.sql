-- Loans joined to borrower, place and institution, counted for every combination and every subtotal.
WITH j AS (SELECT strftime(l.disbursement_date, '%Y-%m') AS m, s.region AS r, i.institution_type AS t, c.income_bracket AS b,
                  l.customer_id, CAST(l.loan_amount AS DECIMAL(18,2)) AS amount, l.loan_status
           FROM (SELECT DISTINCT * FROM loans) l JOIN (SELECT DISTINCT * FROM customers) c USING (customer_id)
           JOIN dim_city USING (city_id) JOIN dim_state s USING (state_id) JOIN institutions i ON i.institution_id = l.institution_id),
g AS (SELECT m, r, t, b, grouping(m) AS gm, grouping(r) AS gr, grouping(t) AS gt, grouping(b) AS gb, count(*) AS n,
             count(DISTINCT customer_id) AS people, CAST(sum(amount) * 100 AS HUGEINT) AS paise, count(*) FILTER (loan_status = 'Defaulted') AS d
      FROM j GROUP BY CUBE (m, r, t, b))
SELECT CASE WHEN gm = 1 THEN 'All' ELSE m END AS cohort_month, CASE WHEN gr = 1 THEN 'All' ELSE r END AS region,
       CASE WHEN gt = 1 THEN 'All' ELSE t END AS institution_type, CASE WHEN gb = 1 THEN 'All' ELSE b END AS income_bracket,
       n AS total_loans, people AS total_borrowers,
       CAST(sign(paise) * ((2 * abs(paise) + 10000000) // 20000000) AS DOUBLE) / 100 AS total_value_cr,
       d AS defaulted_loans, CAST((20000 * d + n) // (2 * n) AS DOUBLE) / 100 AS default_rate_pct
FROM g WHERE n > 0
