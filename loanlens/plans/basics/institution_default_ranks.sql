-- Institutions ranked by defaults within their type.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT l.institution_id, count_if(l.loan_status = 'Defaulted') AS defaults FROM l GROUP BY l.institution_id),
j AS (SELECT i.institution_type, g.institution_id, g.defaults FROM g JOIN institutions i ON g.institution_id = i.institution_id)
SELECT institution_type, institution_id, defaults,
       rank() OVER (PARTITION BY institution_type ORDER BY defaults DESC) AS rank,
       dense_rank() OVER (PARTITION BY institution_type ORDER BY defaults DESC) AS dense_rank
FROM j
