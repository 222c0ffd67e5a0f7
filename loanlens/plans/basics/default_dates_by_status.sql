-- Loans per status and how many carry a default date.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_status, count(*) AS loans, count(default_date) AS with_default_date FROM l GROUP BY loan_status
