-- Loans of each status per programme.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT program_type, count_if(loan_status = 'Active') AS active, count_if(loan_status = 'Closed') AS closed,
       count_if(loan_status = 'Overdue') AS overdue, count_if(loan_status = 'Defaulted') AS defaulted
FROM l GROUP BY program_type
