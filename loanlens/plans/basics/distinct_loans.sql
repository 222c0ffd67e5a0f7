-- Every loan once, all columns.
SELECT DISTINCT * FROM loans
