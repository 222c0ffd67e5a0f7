-- Each investigation table against its expected minimum size.
WITH e AS (SELECT * FROM (VALUES ('dim_state', 18), ('dim_city', 45), ('institutions', 50),
                                 ('customers', 3000), ('loans', 5000)) v(table_name, expected_rows)),
c AS (SELECT 'dim_state' AS table_name, count(*) AS row_count FROM dim_state
      UNION ALL SELECT 'dim_city', count(*) FROM dim_city
      UNION ALL SELECT 'institutions', count(*) FROM institutions
      UNION ALL SELECT 'customers', count(*) FROM customers
      UNION ALL SELECT 'loans', count(*) FROM loans)
SELECT e.table_name, CAST(e.expected_rows AS BIGINT) AS expected_rows, c.row_count,
       CASE WHEN c.row_count >= e.expected_rows THEN 'PASS' ELSE 'WARN' END AS status
FROM e JOIN c ON e.table_name = c.table_name
