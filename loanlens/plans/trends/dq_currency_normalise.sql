-- Rupee amounts: International loans are stored in dollars (83 rupees each).
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT loan_id, program_type, loan_amount,
       CASE WHEN program_type = 'International'
            THEN CAST(CAST(round(loan_amount * 100) AS BIGINT) * 83 AS DOUBLE) / 100
            ELSE loan_amount END AS loan_amount_inr
FROM l
