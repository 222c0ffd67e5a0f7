-- Borrowers per place named city, state.
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT concat_ws(', ', ci.city_name, s.state_name) AS place, count(*) AS borrowers
FROM c JOIN dim_city ci ON c.city_id = ci.city_id JOIN dim_state s ON ci.state_id = s.state_id GROUP BY 1
