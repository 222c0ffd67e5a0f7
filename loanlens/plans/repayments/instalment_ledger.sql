-- Each instalment of the loans disbursed by 2024-07-15 and the day since when it has stayed settled.
WITH plan AS (
  SELECT loan_id, CAST(disbursement_date AS DATE) AS start, CAST(round(monthly_emi * 100) AS BIGINT) AS emi, tenure_months
  FROM tutorial_loans WHERE CAST(disbursement_date AS DATE) <= DATE '2024-07-15'
), payment AS (
  SELECT DISTINCT payment_id, loan_id, payment_date, CAST(round(amount_paid * 100) AS BIGINT) AS paid
  FROM tutorial_repayments WHERE payment_date <= DATE '2024-07-15'
), daily AS (SELECT loan_id, payment_date AS day, sum(paid) AS paid FROM payment GROUP BY ALL),
state AS (SELECT loan_id, day, sum(paid) OVER (PARTITION BY loan_id ORDER BY day) AS received FROM daily),
due AS (SELECT loan_id, start, emi, k FROM plan, LATERAL (SELECT unnest(range(1, tenure_months + 1)) AS k)),
behind AS (
  SELECT loan_id, k, any_value(start) AS start, any_value(emi) AS emi, arg_max(received, day) AS received,
         max(day) FILTER (received < k * emi) AS last_short, list(day ORDER BY day) AS days
  FROM due LEFT JOIN state USING (loan_id) GROUP BY loan_id, k
)
SELECT loan_id, k AS instalment, CAST(start + to_months(CAST(k AS INTEGER)) AS DATE) AS due_date, emi / 100 AS amount_due,
       least(greatest(coalesce(received, 0) - (k - 1) * emi, 0), emi) / 100 AS amount_settled,
       list_filter(days, lambda d: last_short IS NULL OR d > last_short)[1] AS settled_date,
       date_diff('day', CAST(start + to_months(CAST(k AS INTEGER)) AS DATE), list_filter(days, lambda d: last_short IS NULL OR d > last_short)[1]) AS days_late
FROM behind
