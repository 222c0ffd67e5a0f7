-- The ten months with the largest rise in loans over the previous listed month.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS month, count(*) AS "count",
                  CAST(sum(loan_amount) AS BIGINT) AS total FROM tutorial_loans GROUP BY 1),
s AS (SELECT month, "count", total, lag("count") OVER (ORDER BY month) AS prev_count,
             CAST(sum(total) OVER (ORDER BY month) AS BIGINT) AS cumulative_total FROM g),
r AS (SELECT *, row_number() OVER (ORDER BY "count" - prev_count DESC NULLS LAST, month) AS "rank" FROM s)
SELECT * FROM r WHERE "rank" <= 10 ORDER BY "rank"
