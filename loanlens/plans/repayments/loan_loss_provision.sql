-- Expected loss per loan type and stage of arrears at 2024-07-15.
WITH payment AS (
  SELECT DISTINCT payment_id, loan_id, payment_date, CAST(round(amount_paid * 100) AS BIGINT) AS paid FROM tutorial_repayments
), plan AS (
  SELECT loan_id, loan_type, loan_status, tenure_months AS n, CAST(round(monthly_emi * 100) AS BIGINT) AS emi,
         CAST(disbursement_date AS DATE) AS start, CAST(default_date AS DATE) AS fell
  FROM tutorial_loans
), state AS (
  SELECT p.*, day, coalesce((SELECT sum(paid) FROM payment x WHERE x.loan_id = p.loan_id AND payment_date <= day), 0) AS received
  FROM plan p, (VALUES (DATE '2024-07-15'), (DATE '2023-07-15')) AS t(day) WHERE start <= day
), behind AS (
  SELECT *, greatest(received, 0) // emi AS settled,
         date_diff('day', CAST(start + to_months(CAST(greatest(received, 0) // emi + 1 AS INTEGER)) AS DATE), day) AS late FROM state
), staged AS (
  SELECT *, CASE WHEN settled >= n THEN 'Paid off' WHEN late > 90 OR coalesce(fell <= day, false) THEN 'In default' WHEN late <= 0 THEN 'Current'
                 WHEN late <= 30 THEN '1-30' WHEN late <= 60 THEN '31-60' ELSE '61-90' END AS stage FROM behind
), chance AS (
  SELECT a.stage, avg(CAST(b.stage = 'In default' AS INTEGER)) AS p
  FROM staged a JOIN staged b USING (loan_id) WHERE a.day < b.day GROUP BY a.stage
), defaulted AS (
  SELECT loan_type, greatest(emi * n - coalesce(sum(paid) FILTER (payment_date <= fell), 0), 0) AS exposure,
         greatest(coalesce(sum(paid) FILTER (payment_date > fell AND payment_date <= DATE '2024-07-15'), 0), 0) AS back
  FROM plan LEFT JOIN payment USING (loan_id) WHERE loan_status = 'Defaulted' AND fell <= DATE '2024-07-15' GROUP BY loan_id, loan_type, emi, n
), lost AS (SELECT loan_type, sum(exposure - least(back, exposure)) / nullif(sum(exposure), 0) AS lgd FROM defaulted GROUP BY loan_type),
unpaid AS (
  SELECT loan_type, stage, count(*) AS loans, sum(emi * n - received) / 100 AS exposure FROM staged
  WHERE day = DATE '2024-07-15' AND stage <> 'Paid off' GROUP BY ALL
), rated AS (
  SELECT loan_type, stage, loans, exposure, CASE WHEN stage = 'In default' THEN 1.0::DOUBLE ELSE p END AS default_probability, lgd AS loss_given_default
  FROM unpaid LEFT JOIN chance USING (stage) LEFT JOIN lost USING (loan_type)
)
SELECT *, exposure * default_probability * loss_given_default AS expected_loss FROM rated ORDER BY loan_type, stage
