-- Loans, first and last disbursement, calendar years and dated defaults.
SELECT count(DISTINCT loan_id) AS total_loans,
       min(disbursement_date) AS earliest_disbursement,
       max(disbursement_date) AS latest_disbursement,
       count(DISTINCT year(disbursement_date)) AS year_span,
       count(DISTINCT CASE WHEN default_date IS NOT NULL THEN loan_id END) AS loans_with_default_date
FROM loans
