-- Borrowers per credit-score band, in ladder order.
WITH c AS (SELECT DISTINCT * FROM customers),
b AS (SELECT CASE WHEN cibil_score < 600 THEN '<600'
                  WHEN cibil_score BETWEEN 600 AND 650 THEN '600-650'
                  WHEN cibil_score BETWEEN 651 AND 700 THEN '651-700'
                  WHEN cibil_score BETWEEN 701 AND 750 THEN '701-750'
                  WHEN cibil_score > 750 THEN '750+' END AS score_band FROM c)
SELECT score_band, count(*) AS borrowers FROM b GROUP BY score_band
ORDER BY CASE score_band WHEN '<600' THEN 0 WHEN '600-650' THEN 1 WHEN '651-700' THEN 2
                         WHEN '701-750' THEN 3 WHEN '750+' THEN 4 ELSE 5 END
