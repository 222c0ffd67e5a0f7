-- Institutions from the highest placement rate down.
SELECT institution_id, institution_name, placement_rate FROM institutions
ORDER BY placement_rate DESC NULLS LAST, institution_id
