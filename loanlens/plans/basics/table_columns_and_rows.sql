-- Column names as declared and stored row count of each investigation table.
SELECT 'dim_state' AS table_name, 'state_id,state_name,region' AS column_names, (SELECT count(*) FROM dim_state) AS row_count
UNION ALL SELECT 'dim_city', 'city_id,city_name,state_id,tier_classification', (SELECT count(*) FROM dim_city)
UNION ALL SELECT 'institutions', 'institution_id,institution_name,institution_type,accreditation_grade,placement_rate,established_year,tier', (SELECT count(*) FROM institutions)
UNION ALL SELECT 'customers', 'customer_id,full_name,gender,age,city_id,annual_income,income_bracket,cibil_score,employment_type,customer_since,status,campaign_flag', (SELECT count(*) FROM customers)
UNION ALL SELECT 'loans', 'loan_id,customer_id,institution_id,loan_amount,interest_rate,disbursement_date,application_date,maturity_date,loan_status,default_date,loan_purpose,program_type', (SELECT count(*) FROM loans)
