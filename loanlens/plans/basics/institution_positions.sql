-- Institutions numbered by loan count.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT institution_id, count(*) AS loans FROM l GROUP BY institution_id)
SELECT institution_id, loans, row_number() OVER (ORDER BY loans DESC, institution_id) AS position FROM g
