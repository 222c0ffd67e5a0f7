-- Institutions with placement rates over 100 blanked.
SELECT institution_id, institution_name, institution_type,
       CASE WHEN placement_rate > 100 THEN NULL ELSE placement_rate END AS placement_rate
FROM institutions
