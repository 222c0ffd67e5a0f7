-- Stored rows of each table of both books, copies included.
SELECT 'dim_state' AS table_name, count(*) AS row_count FROM dim_state
UNION ALL SELECT 'dim_city', count(*) FROM dim_city
UNION ALL SELECT 'institutions', count(*) FROM institutions
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'tutorial_states', count(*) FROM tutorial_states
UNION ALL SELECT 'tutorial_cities', count(*) FROM tutorial_cities
UNION ALL SELECT 'tutorial_customers', count(*) FROM tutorial_customers
UNION ALL SELECT 'tutorial_loans', count(*) FROM tutorial_loans
