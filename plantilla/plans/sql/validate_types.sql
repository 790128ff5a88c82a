SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'office_code' AS column_name, CAST(length(office_code) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM offices) WHERE length(office_code) > 20
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM offices) WHERE length(name) > 100
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'city' AS column_name, CAST(length(city) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM offices) WHERE length(city) > 50
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'country' AS column_name, CAST(length(country) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM offices) WHERE length(country) > 50
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'region' AS column_name, CAST(length(region) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM offices) WHERE length(region) > 50
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'postal_code' AS column_name, CAST(length(postal_code) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM offices) WHERE length(postal_code) > 20
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'phone' AS column_name, CAST(length(phone) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM offices) WHERE length(phone) > 20
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'address' AS column_name, CAST(length(address) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM offices) WHERE length(address) > 100
UNION ALL
SELECT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'department_id' AS column_name, CAST(length(department_id) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM departments) WHERE length(department_id) > 20
UNION ALL
SELECT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM departments) WHERE length(name) > 50
UNION ALL
SELECT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'office_code' AS column_name, CAST(length(office_code) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM departments) WHERE length(office_code) > 20
UNION ALL
SELECT 'positions' AS table_name, CAST(position_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM positions) WHERE length(name) > 50
UNION ALL
SELECT 'positions' AS table_name, CAST(position_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'salary_level' AS column_name, CAST(length(salary_level) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM positions) WHERE length(salary_level) > 20
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'employee_id' AS column_name, CAST(length(employee_id) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM employees) WHERE length(employee_id) > 20
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM employees) WHERE length(first_name) > 100
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'last_name' AS column_name, CAST(length(last_name) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM employees) WHERE length(last_name) > 100
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'gender' AS column_name, CAST(length(gender) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM employees) WHERE length(gender) > 20
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'marital_status' AS column_name, CAST(length(marital_status) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM employees) WHERE length(marital_status) > 50
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM employees) WHERE length(email) > 100
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'phone' AS column_name, CAST(length(phone) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM employees) WHERE length(phone) > 20
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'department_id' AS column_name, CAST(length(department_id) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM employees) WHERE length(department_id) > 20
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'manager_id' AS column_name, CAST(length(manager_id) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM employees) WHERE length(manager_id) > 20
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'office_code' AS column_name, CAST(length(office_code) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM employees) WHERE length(office_code) > 20
UNION ALL
SELECT 'absences' AS table_name, CAST(absence_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'employee_id' AS column_name, CAST(length(employee_id) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM absences) WHERE length(employee_id) > 20
UNION ALL
SELECT 'absences' AS table_name, CAST(absence_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'absence_type' AS column_name, CAST(length(absence_type) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM absences) WHERE length(absence_type) > 100
UNION ALL
SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'employee_id' AS column_name, CAST(length(employee_id) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM reviews) WHERE length(employee_id) > 20
UNION ALL
SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'reviewer_id' AS column_name, CAST(length(reviewer_id) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM reviews) WHERE length(reviewer_id) > 20
UNION ALL
SELECT 'courses' AS table_name, CAST(course_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM courses) WHERE length(name) > 150
UNION ALL
SELECT 'courses' AS table_name, CAST(course_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'provider' AS column_name, CAST(length(provider) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM courses) WHERE length(provider) > 100
UNION ALL
SELECT 'enrollments' AS table_name, CAST(employee_id AS VARCHAR) || '|' || CAST(course_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'employee_id' AS column_name, CAST(length(employee_id) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM enrollments) WHERE length(employee_id) > 20
UNION ALL
SELECT 'enrollments' AS table_name, CAST(employee_id AS VARCHAR) || '|' || CAST(course_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'status' AS column_name, CAST(length(status) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM enrollments) WHERE length(status) > 20
