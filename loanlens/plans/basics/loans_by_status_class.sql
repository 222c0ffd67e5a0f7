-- Loans per status with its class from a literal lookup; unknown statuses keep a NULL class.
WITH l AS (SELECT DISTINCT * FROM loans),
k(loan_status, status_class) AS (VALUES ('Active', 'performing'), ('Closed', 'repaid'), ('Overdue', 'at risk'), ('Defaulted', 'lost'))
SELECT l.loan_status, k.status_class, count(*) AS loans
FROM l LEFT JOIN k ON l.loan_status = k.loan_status
GROUP BY l.loan_status, k.status_class
