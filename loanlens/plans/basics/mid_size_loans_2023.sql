-- Loans of 3 to 6 lakh disbursed in 2023.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_id, loan_amount, disbursement_date FROM l
WHERE loan_amount BETWEEN 300000 AND 600000
  AND disbursement_date >= DATE '2023-01-01' AND disbursement_date < DATE '2024-01-01'
