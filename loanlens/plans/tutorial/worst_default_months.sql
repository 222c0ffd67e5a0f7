-- The ten disbursement months with the highest rounded default rate.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS disbursement_month, count(*) AS loans_disbursed,
                  count(*) FILTER (WHERE loan_status = 'Defaulted') AS defaulted_loans
           FROM tutorial_loans GROUP BY 1),
r AS (SELECT *, CAST((20000 * defaulted_loans + loans_disbursed) // (2 * loans_disbursed) AS DOUBLE) / 100 AS default_rate_pct FROM g),
k AS (SELECT *, row_number() OVER (ORDER BY default_rate_pct DESC, disbursement_month) AS rank_by_default_rate FROM r)
SELECT * FROM k WHERE rank_by_default_rate <= 10 ORDER BY rank_by_default_rate
