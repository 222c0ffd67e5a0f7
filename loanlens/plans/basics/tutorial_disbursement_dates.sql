-- Tutorial disbursement text read as dates: unreadable count and span.
WITH d AS (SELECT CAST(try_strptime(disbursement_date, '%Y-%m-%d') AS DATE) AS d FROM tutorial_loans)
SELECT count(*) AS loans, count_if(d IS NULL) AS unreadable,
       strftime(min(d), '%Y-%m-%d') AS first_date, strftime(max(d), '%Y-%m-%d') AS last_date FROM d
