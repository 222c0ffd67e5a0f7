-- Loans per month against the mean of the listed months in a three-month calendar window.
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT strftime(disbursement_date, '%Y-%m') AS disbursement_month, count(*) AS loans_disbursed,
             year(disbursement_date) * 12 + month(disbursement_date) - 1 AS i
      FROM l GROUP BY 1, 3),
w AS (SELECT a.disbursement_month, a.loans_disbursed, count(*) AS k, sum(b.loans_disbursed) AS s
      FROM m a JOIN m b ON b.i BETWEEN a.i - 2 AND a.i GROUP BY 1, 2)
SELECT disbursement_month, loans_disbursed, k AS months_in_window,
       CAST((2 * s * 100 + k) // (2 * k) AS DOUBLE) / 100 AS rolling_avg_loans,
       CAST(sign(loans_disbursed * k - s) * ((2 * abs(loans_disbursed * k - s) * 100 + k) // (2 * k)) AS DOUBLE) / 100
         AS gap_to_average
FROM w ORDER BY disbursement_month
