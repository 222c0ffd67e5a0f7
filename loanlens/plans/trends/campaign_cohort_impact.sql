-- Default rate of campaign-cohort borrowers against other borrowers of the same credit band.
WITH l AS (SELECT DISTINCT * FROM loans), c AS (SELECT DISTINCT * FROM customers),
p AS (SELECT customer_id, count(*) AS n, count_if(loan_status = 'Defaulted') AS d FROM l GROUP BY customer_id),
j AS (SELECT p.n, p.d, c.campaign_flag IS NOT NULL AS inn,
             CASE WHEN c.cibil_score < 600 THEN '<600'
                  WHEN c.cibil_score BETWEEN 600 AND 650 THEN '600-650'
                  WHEN c.cibil_score BETWEEN 651 AND 700 THEN '651-700'
                  WHEN c.cibil_score BETWEEN 701 AND 750 THEN '701-750'
                  WHEN c.cibil_score > 750 THEN '750+' END AS score_band
      FROM p JOIN c ON p.customer_id = c.customer_id),
g AS (SELECT score_band,
             coalesce(sum(n) FILTER (WHERE inn), 0) AS cn, coalesce(sum(d) FILTER (WHERE inn), 0) AS cd,
             coalesce(sum(n) FILTER (WHERE NOT inn), 0) AS o_n, coalesce(sum(d) FILTER (WHERE NOT inn), 0) AS o_d
      FROM j GROUP BY score_band),
x AS (SELECT *, (cd * o_n - o_d * cn) * 100 AS gap_num, cn * o_n AS gap_den FROM g)
SELECT score_band,
       cn AS campaign_loans, cd AS campaign_defaults,
       CASE WHEN cn <> 0 THEN CAST(sign(cd) * ((2 * abs(cd) * 10000 + cn) // (2 * cn)) AS DOUBLE) / 100 END AS campaign_default_rate_pct,
       o_n AS other_loans, o_d AS other_defaults,
       CASE WHEN o_n <> 0 THEN CAST(sign(o_d) * ((2 * abs(o_d) * 10000 + o_n) // (2 * o_n)) AS DOUBLE) / 100 END AS other_default_rate_pct,
       CASE WHEN gap_den <> 0 THEN CAST(sign(gap_num) * ((2 * abs(gap_num) * 100 + gap_den) // (2 * gap_den)) AS DOUBLE) / 100 END AS rate_gap_pct
FROM x
ORDER BY CASE score_band WHEN '<600' THEN 0 WHEN '600-650' THEN 1 WHEN '651-700' THEN 2
                         WHEN '701-750' THEN 3 WHEN '750+' THEN 4 ELSE 5 END
