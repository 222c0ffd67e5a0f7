-- Income brackets whose borrowers borrow more on average than all borrowers.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
per AS (SELECT customer_id, sum(CAST(loan_amount AS DECIMAL(18,2))) AS borrowed FROM l GROUP BY customer_id),
wb AS (SELECT per.*, c.income_bracket FROM per JOIN c ON per.customer_id = c.customer_id),
br AS (SELECT income_bracket, count(*) AS borrowers, sum(borrowed) AS total_borrowed FROM wb GROUP BY income_bracket),
bk AS (SELECT count(*) AS n, sum(borrowed) AS s FROM wb)
SELECT income_bracket, borrowers, total_borrowed FROM br, bk
WHERE total_borrowed * n > s * borrowers
