-- Only the earliest month of the month-over-month result lacks a previous value.
WITH g AS (SELECT substr(disbursement_date, 1, 7) AS m, count(*) AS c FROM tutorial_loans GROUP BY 1),
p AS (SELECT m, lag(c) OVER (ORDER BY m) AS prev FROM g),
a AS (SELECT min(m) AS earliest_period, arg_min(prev IS NULL, m) AS earliest_is_null,
             count(*) FILTER (WHERE prev IS NULL AND m > (SELECT min(m) FROM p)) AS other_nulls FROM p)
SELECT earliest_period, earliest_is_null, other_nulls,
       coalesce(earliest_is_null, false) AND other_nulls = 0 AS passed
FROM a
