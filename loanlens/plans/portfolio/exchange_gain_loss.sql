-- Open dollar loans by month of disbursement, valued at the rate of that day and at that of 2024-07-15.
WITH l AS (
  SELECT DISTINCT loan_id, disbursement_date AS day, CAST(loan_amount AS DECIMAL(18, 2)) AS usd FROM loans JOIN loan_currencies USING (loan_id)
  WHERE currency = 'USD' AND loan_status <> 'Closed' AND disbursement_date <= DATE '2024-07-15'
), r AS (SELECT rate_date, CAST(rupees_per_dollar AS DECIMAL(12, 4)) AS rate FROM exchange_rates),
valued AS (
  SELECT l.*, coalesce(r.rate, (SELECT arg_min(rate, rate_date) FROM r)) AS rate,
         coalesce((SELECT arg_max(rate, rate_date) FROM r WHERE rate_date <= DATE '2024-07-15'), (SELECT arg_min(rate, rate_date) FROM r)) AS today
  FROM l ASOF LEFT JOIN r ON l.day >= r.rate_date
), sums AS (
  SELECT strftime(day, '%Y-%m') AS cohort_month, count(*) AS open_loans, sum(usd) AS usd,
         round(sum(usd * rate), 2) AS booked, round(sum(usd * today), 2) AS now FROM valued GROUP BY 1
)
SELECT cohort_month, open_loans, CAST(usd AS DOUBLE) AS amount_usd, CAST(booked AS DOUBLE) AS booked_value_inr,
       CAST(now AS DOUBLE) AS current_value_inr, CAST(now - booked AS DOUBLE) AS exchange_gain_inr FROM sums ORDER BY 1
