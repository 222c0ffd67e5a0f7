-- Every instalment due so far, compared with all payments up to its due date and up to today.
WITH p AS (SELECT DISTINCT r.* FROM tutorial_repayments r SEMI JOIN tutorial_loans USING (loan_id) WHERE payment_date <= DATE '2024-07-15'),
k AS (SELECT loan_id, CAST(disbursement_date AS DATE) AS start, CAST(monthly_emi AS DECIMAL(18,2)) AS emi, unnest(range(1, tenure_months + 1)) AS k FROM tutorial_loans),
d AS (SELECT *, CAST(start + to_months(CAST(k AS INTEGER)) AS DATE) AS due_on FROM k),
i AS (SELECT d.loan_id, k, emi, due_on, coalesce(sum(CAST(amount_paid AS DECIMAL(18,2))) FILTER (payment_date <= due_on), 0) AS by_then,
             coalesce(sum(CAST(amount_paid AS DECIMAL(18,2))), 0) AS by_now
      FROM d LEFT JOIN p USING (loan_id) WHERE due_on <= DATE '2024-07-15' GROUP BY ALL),
a AS (SELECT strftime(due_on, '%Y-%m') AS month, count(*) AS n, sum(emi) AS due, count(*) FILTER (by_then >= k * emi) AS on_time,
             count(*) FILTER (by_now >= k * emi) AS to_date FROM i GROUP BY 1),
c AS (SELECT strftime(payment_date, '%Y-%m') AS month, sum(CAST(amount_paid AS DECIMAL(18,2))) AS collected FROM p GROUP BY 1)
SELECT month, coalesce(n, 0) AS instalments_due, CAST(coalesce(due, 0) AS DOUBLE) AS amount_due, CAST(coalesce(collected, 0) AS DOUBLE) AS amount_collected,
       coalesce(on_time, 0) AS settled_on_time, coalesce(to_date, 0) AS settled_to_date,
       CASE WHEN n > 0 THEN CAST((20000 * on_time + n) // (2 * n) AS DOUBLE) / 100 END AS on_time_pct
FROM a FULL JOIN c USING (month) ORDER BY month
