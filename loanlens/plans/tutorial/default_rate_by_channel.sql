-- Default rate and lift by channel and loan type, with a row for all of either.
WITH g AS (SELECT source_channel, loan_type, grouping(source_channel) AS gc, grouping(loan_type) AS gt, count(*) AS n,
                  count(*) FILTER (loan_status = 'Defaulted') AS d
           FROM tutorial_loans GROUP BY GROUPING SETS ((source_channel, loan_type), (source_channel), (loan_type))),
t AS (SELECT count(*) AS an, count(*) FILTER (loan_status = 'Defaulted') AS ad FROM tutorial_loans)
SELECT CASE WHEN gc = 1 THEN 'All' ELSE source_channel END AS source_channel,
       CASE WHEN gt = 1 THEN 'All' ELSE loan_type END AS loan_type, n AS total_loans, d AS defaulted_loans,
       CAST((20000 * d + n) // (2 * n) AS DOUBLE) / 100 AS default_rate_pct,
       CASE WHEN ad > 0 THEN CAST((200 * d * an + n * ad) // (2 * n * ad) AS DOUBLE) / 100 END AS lift
FROM g, t
