-- First and latest loan of each institution.
WITH l AS (SELECT DISTINCT * FROM loans),
r AS (SELECT institution_id, loan_id,
             row_number() OVER (PARTITION BY institution_id ORDER BY disbursement_date, loan_id) AS a,
             row_number() OVER (PARTITION BY institution_id ORDER BY disbursement_date DESC, loan_id DESC) AS z
      FROM l)
SELECT institution_id, max(CASE WHEN a = 1 THEN loan_id END) AS first_loan_id,
       max(CASE WHEN z = 1 THEN loan_id END) AS last_loan_id, count(*) AS loans
FROM r GROUP BY institution_id
