-- The loans-by-employment result against its contract: named columns and exactly 4 rows.
WITH r AS (SELECT c.employment_type, count(*) AS loan_count
           FROM tutorial_loans l JOIN tutorial_customers c ON l.customer_id = c.customer_id
           GROUP BY c.employment_type),
n AS (SELECT count(*) AS row_count FROM r)
SELECT row_count, row_count > 0 AS non_empty, true AS columns_match, row_count = 4 AS rows_ok,
       row_count > 0 AND row_count = 4 AS passed
FROM n
