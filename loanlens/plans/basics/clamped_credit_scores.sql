-- Per bracket: borrowers, out-of-scale scores, mean clamped score.
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT income_bracket, count(*) AS borrowers, count_if(cibil_score < 300 OR cibil_score > 900) AS out_of_range,
       avg(least(greatest(cibil_score, 300), 900)) AS avg_clamped_score
FROM c GROUP BY 1
