-- Exposure at default, later recoveries up to it, and the loss that remains, by loan type.
WITH p AS (SELECT DISTINCT * FROM tutorial_repayments WHERE payment_date <= DATE '2024-07-15'),
l AS (SELECT loan_id, loan_type, CAST(default_date AS DATE) AS fell, CAST(monthly_emi AS DECIMAL(18,2)) * tenure_months AS plan
      FROM tutorial_loans WHERE loan_status = 'Defaulted' AND CAST(default_date AS DATE) <= DATE '2024-07-15'),
x AS (SELECT l.loan_id, loan_type, greatest(plan - coalesce(sum(CAST(amount_paid AS DECIMAL(18,2))) FILTER (payment_date <= fell), 0), 0) AS exposure,
             greatest(coalesce(sum(CAST(amount_paid AS DECIMAL(18,2))) FILTER (payment_date > fell), 0), 0) AS later
      FROM l LEFT JOIN p USING (loan_id) GROUP BY l.loan_id, loan_type, plan),
s AS (SELECT loan_type, count(*) AS n, CAST(sum(exposure) * 100 AS HUGEINT) AS e, CAST(sum(least(later, exposure)) * 100 AS HUGEINT) AS r FROM x GROUP BY 1)
SELECT loan_type, n AS defaulted_loans, CAST(e AS DOUBLE) / 100 AS exposure_at_default, CAST(r AS DOUBLE) / 100 AS recovered_amount,
       CAST(e - r AS DOUBLE) / 100 AS net_loss,
       CASE WHEN e > 0 THEN CAST((20000 * (e - r) + e) // (2 * e) AS DOUBLE) / 100 END AS loss_given_default_pct
FROM s ORDER BY loan_type
