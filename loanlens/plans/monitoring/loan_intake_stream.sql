WITH judged AS (
    SELECT *, coalesce(loan_amount < 0, FALSE) OR coalesce(maturity_date < disbursement_date, FALSE)
        OR coalesce(disbursement_date > DATE '2024-07-15', FALSE)
        OR coalesce(application_date >= disbursement_date, FALSE) AS faulty
    FROM (SELECT DISTINCT * FROM loans)
), months AS (
    SELECT strftime(disbursement_date, '%Y-%m') AS cohort_month,
           count(*) FILTER (NOT faulty) AS accepted_loans,
           count(*) FILTER (faulty) AS quarantined_loans,
           coalesce(sum(loan_amount::DECIMAL(18, 2)) FILTER (NOT faulty), 0)::DOUBLE AS accepted_amount,
           count(*) FILTER (NOT faulty AND loan_status = 'Defaulted') AS defaulted_loans
    FROM judged GROUP BY 1
)
SELECT *, CASE WHEN accepted_loans > 0 THEN ((20000 * defaulted_loans + accepted_loans) // (2 * accepted_loans)) / 100 END AS default_rate_pct
FROM months ORDER BY cohort_month
