-- Borrowers per age band, youngest first.
WITH c AS (SELECT DISTINCT * FROM customers),
b AS (SELECT CASE WHEN age < 25 THEN '18-24' WHEN age BETWEEN 25 AND 35 THEN '25-35'
                  WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 60 THEN '46-60'
                  WHEN age > 60 THEN '60+' END AS age_band FROM c)
SELECT age_band, count(*) AS borrowers FROM b GROUP BY age_band
ORDER BY CASE age_band WHEN '18-24' THEN 0 WHEN '25-35' THEN 1 WHEN '36-45' THEN 2
                       WHEN '46-60' THEN 3 WHEN '60+' THEN 4 ELSE 5 END
