-- Every instalment is listed with its due date; the oldest one that the payments leave open sets the bucket.
WITH p AS (SELECT DISTINCT * FROM tutorial_repayments),
r AS (SELECT loan_id, sum(CAST(amount_paid AS DECIMAL(18,2))) AS received FROM p WHERE payment_date <= DATE '2024-07-15' GROUP BY 1),
l AS (SELECT t.*, CAST(disbursement_date AS DATE) AS start, CAST(monthly_emi AS DECIMAL(18,2)) AS emi, coalesce(received, 0) AS received
      FROM tutorial_loans t LEFT JOIN r USING (loan_id) WHERE CAST(disbursement_date AS DATE) <= DATE '2024-07-15'),
k AS (SELECT *, unnest(range(1, tenure_months + 1)) AS k FROM l),
d AS (SELECT *, CAST(start + to_months(CAST(k AS INTEGER)) AS DATE) AS due_on FROM k),
s AS (SELECT loan_id, customer_id, any_value(received) AS received,
             coalesce(sum(emi) FILTER (due_on <= DATE '2024-07-15'), 0) AS due,
             min(due_on) FILTER (received < k * emi) AS oldest FROM d GROUP BY 1, 2),
a AS (SELECT *, greatest(DATE '2024-07-15' - oldest, 0) AS late FROM s)
SELECT loan_id, customer_id, CAST(due AS DOUBLE) AS amount_due, CAST(received AS DOUBLE) AS amount_received,
       CAST(greatest(due - received, 0) AS DOUBLE) AS arrears,
       CASE WHEN oldest IS NULL THEN 0 ELSE late END AS days_past_due,
       CASE WHEN oldest IS NULL THEN 'Paid off' WHEN late = 0 THEN 'Current' WHEN late <= 30 THEN '1-30'
            WHEN late <= 60 THEN '31-60' WHEN late <= 90 THEN '61-90' ELSE '90+' END AS bucket
FROM a
