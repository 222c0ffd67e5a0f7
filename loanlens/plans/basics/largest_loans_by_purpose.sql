-- Three largest loans of each purpose.
WITH l AS (SELECT DISTINCT * FROM loans),
r AS (SELECT loan_purpose, row_number() OVER (PARTITION BY loan_purpose ORDER BY loan_amount DESC, loan_id) AS rank,
             loan_id, loan_amount FROM l)
SELECT * FROM r WHERE rank <= 3
