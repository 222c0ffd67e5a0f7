-- The ageing bucket of every loan at every month end, computed afresh from all payments up to that day.
WITH p AS (SELECT DISTINCT * FROM tutorial_repayments),
e AS (SELECT CAST(unnest(generate_series(DATE '2015-02-01', DATE '2024-07-01', INTERVAL 1 MONTH)) AS DATE) - 1 AS day),
l AS (SELECT loan_id, tenure_months, CAST(disbursement_date AS DATE) AS start, CAST(monthly_emi AS DECIMAL(18,2)) AS emi FROM tutorial_loans),
r AS (SELECT l.*, day, coalesce(sum(CAST(amount_paid AS DECIMAL(18,2))), 0) AS received
      FROM l JOIN e ON start <= day LEFT JOIN p ON p.loan_id = l.loan_id AND payment_date <= day GROUP BY ALL),
k AS (SELECT *, unnest(range(1, tenure_months + 1)) AS k FROM r),
o AS (SELECT loan_id, day, min(CAST(start + to_months(CAST(k AS INTEGER)) AS DATE)) FILTER (received < k * emi) AS oldest FROM k GROUP BY 1, 2),
b AS (SELECT loan_id, day, CASE WHEN oldest IS NULL THEN 'Paid off' WHEN day <= oldest THEN 'Current' WHEN day - oldest <= 30 THEN '1-30'
             WHEN day - oldest <= 60 THEN '31-60' WHEN day - oldest <= 90 THEN '61-90' ELSE '90+' END AS bucket FROM o),
m AS (SELECT y.day, x.bucket AS from_bucket, y.bucket AS to_bucket, count(*) AS loans
      FROM b x JOIN b y ON x.loan_id = y.loan_id AND y.day = last_day(x.day + 1) GROUP BY ALL),
t AS (SELECT *, sum(loans) OVER (PARTITION BY day, from_bucket) AS n FROM m)
SELECT strftime(day, '%Y-%m') AS month, from_bucket, to_bucket, loans,
       CAST((200 * 100 * loans + n) // (2 * n) AS DOUBLE) / 100 AS roll_rate_pct
FROM t ORDER BY month, from_bucket, to_bucket
