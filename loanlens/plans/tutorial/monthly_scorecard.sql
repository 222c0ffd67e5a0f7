-- Monthly scorecard: volume, rank, running total, previous month, growth, highlight.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS month, count(*) AS loans_disbursed FROM tutorial_loans GROUP BY 1),
s AS (SELECT month, loans_disbursed,
             row_number() OVER (ORDER BY loans_disbursed DESC, month) AS volume_rank,
             CAST(sum(loans_disbursed) OVER (ORDER BY month) AS BIGINT) AS cumulative_loans,
             lag(loans_disbursed) OVER (ORDER BY month) AS prev_month_loans
      FROM g)
SELECT month, loans_disbursed, volume_rank, cumulative_loans, prev_month_loans,
       CASE WHEN prev_month_loans > 0 THEN
         CAST(sign(loans_disbursed - prev_month_loans)
              * ((2 * abs(loans_disbursed - prev_month_loans) * 10000 + prev_month_loans) // (2 * prev_month_loans))
              AS DOUBLE) / 100 END AS mom_growth_pct,
       CASE WHEN volume_rank <= 5 THEN 'Top 5' ELSE '' END AS highlight
FROM s ORDER BY month
