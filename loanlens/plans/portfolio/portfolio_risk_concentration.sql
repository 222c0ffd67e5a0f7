-- Loans by size band with status counts, bands in ladder order.
WITH l AS (SELECT DISTINCT * FROM loans),
b AS (SELECT CASE WHEN loan_amount < 300000 THEN 0
                  WHEN loan_amount <= 600000 THEN 1
                  ELSE 2 END AS o, loan_status FROM l)
SELECT CASE o WHEN 0 THEN 'Small (<₹3L)' WHEN 1 THEN 'Medium (₹3L-₹6L)' ELSE 'Large (>₹6L)' END AS risk_band,
       count(*) AS total_loans,
       count(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_count,
       count(*) FILTER (WHERE loan_status = 'Overdue') AS overdue_count,
       count(*) FILTER (WHERE loan_status = 'Active') AS active_count
FROM b GROUP BY o ORDER BY o
