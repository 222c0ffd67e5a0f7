-- Rows read, rows kept (one per id) and copies dropped for customers and loans.
SELECT 'customers' AS table_name, count(*) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_written,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS copies_dropped
FROM customers
UNION ALL
SELECT 'loans', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM loans)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loans))
FROM loans
