SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'office_code' AS column_name FROM (SELECT DISTINCT * FROM offices) WHERE office_code IS NULL
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'name' AS column_name FROM (SELECT DISTINCT * FROM offices) WHERE name IS NULL
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'city' AS column_name FROM (SELECT DISTINCT * FROM offices) WHERE city IS NULL
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'country' AS column_name FROM (SELECT DISTINCT * FROM offices) WHERE country IS NULL
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'region' AS column_name FROM (SELECT DISTINCT * FROM offices) WHERE region IS NULL
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'postal_code' AS column_name FROM (SELECT DISTINCT * FROM offices) WHERE postal_code IS NULL
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'phone' AS column_name FROM (SELECT DISTINCT * FROM offices) WHERE phone IS NULL
UNION ALL
SELECT 'offices' AS table_name, CAST(office_code AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'address' AS column_name FROM (SELECT DISTINCT * FROM offices) WHERE address IS NULL
UNION ALL
SELECT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'department_id' AS column_name FROM (SELECT DISTINCT * FROM departments) WHERE department_id IS NULL
UNION ALL
SELECT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'name' AS column_name FROM (SELECT DISTINCT * FROM departments) WHERE name IS NULL
UNION ALL
SELECT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'office_code' AS column_name FROM (SELECT DISTINCT * FROM departments) WHERE office_code IS NULL
UNION ALL
SELECT 'positions' AS table_name, CAST(position_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'position_id' AS column_name FROM (SELECT DISTINCT * FROM positions) WHERE position_id IS NULL
UNION ALL
SELECT 'positions' AS table_name, CAST(position_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'name' AS column_name FROM (SELECT DISTINCT * FROM positions) WHERE name IS NULL
UNION ALL
SELECT 'positions' AS table_name, CAST(position_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'salary_level' AS column_name FROM (SELECT DISTINCT * FROM positions) WHERE salary_level IS NULL
UNION ALL
SELECT 'positions' AS table_name, CAST(position_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'min_salary' AS column_name FROM (SELECT DISTINCT * FROM positions) WHERE min_salary IS NULL
UNION ALL
SELECT 'positions' AS table_name, CAST(position_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'max_salary' AS column_name FROM (SELECT DISTINCT * FROM positions) WHERE max_salary IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'employee_id' AS column_name FROM (SELECT DISTINCT * FROM employees) WHERE employee_id IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'first_name' AS column_name FROM (SELECT DISTINCT * FROM employees) WHERE first_name IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'last_name' AS column_name FROM (SELECT DISTINCT * FROM employees) WHERE last_name IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'birth_date' AS column_name FROM (SELECT DISTINCT * FROM employees) WHERE birth_date IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'email' AS column_name FROM (SELECT DISTINCT * FROM employees) WHERE email IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'hire_date' AS column_name FROM (SELECT DISTINCT * FROM employees) WHERE hire_date IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'department_id' AS column_name FROM (SELECT DISTINCT * FROM employees) WHERE department_id IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'position_id' AS column_name FROM (SELECT DISTINCT * FROM employees) WHERE position_id IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'salary' AS column_name FROM (SELECT DISTINCT * FROM employees) WHERE salary IS NULL
UNION ALL
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'office_code' AS column_name FROM (SELECT DISTINCT * FROM employees) WHERE office_code IS NULL
UNION ALL
SELECT 'absences' AS table_name, CAST(absence_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'absence_id' AS column_name FROM (SELECT DISTINCT * FROM absences) WHERE absence_id IS NULL
UNION ALL
SELECT 'absences' AS table_name, CAST(absence_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'employee_id' AS column_name FROM (SELECT DISTINCT * FROM absences) WHERE employee_id IS NULL
UNION ALL
SELECT 'absences' AS table_name, CAST(absence_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'absence_type' AS column_name FROM (SELECT DISTINCT * FROM absences) WHERE absence_type IS NULL
UNION ALL
SELECT 'absences' AS table_name, CAST(absence_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'start_date' AS column_name FROM (SELECT DISTINCT * FROM absences) WHERE start_date IS NULL
UNION ALL
SELECT 'absences' AS table_name, CAST(absence_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'end_date' AS column_name FROM (SELECT DISTINCT * FROM absences) WHERE end_date IS NULL
UNION ALL
SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'review_id' AS column_name FROM (SELECT DISTINCT * FROM reviews) WHERE review_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'employee_id' AS column_name FROM (SELECT DISTINCT * FROM reviews) WHERE employee_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'review_date' AS column_name FROM (SELECT DISTINCT * FROM reviews) WHERE review_date IS NULL
UNION ALL
SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'score' AS column_name FROM (SELECT DISTINCT * FROM reviews) WHERE score IS NULL
UNION ALL
SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'reviewer_id' AS column_name FROM (SELECT DISTINCT * FROM reviews) WHERE reviewer_id IS NULL
UNION ALL
SELECT 'courses' AS table_name, CAST(course_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'course_id' AS column_name FROM (SELECT DISTINCT * FROM courses) WHERE course_id IS NULL
UNION ALL
SELECT 'courses' AS table_name, CAST(course_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'name' AS column_name FROM (SELECT DISTINCT * FROM courses) WHERE name IS NULL
UNION ALL
SELECT 'courses' AS table_name, CAST(course_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'start_date' AS column_name FROM (SELECT DISTINCT * FROM courses) WHERE start_date IS NULL
UNION ALL
SELECT 'courses' AS table_name, CAST(course_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'end_date' AS column_name FROM (SELECT DISTINCT * FROM courses) WHERE end_date IS NULL
UNION ALL
SELECT 'enrollments' AS table_name, CAST(employee_id AS VARCHAR) || '|' || CAST(course_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'employee_id' AS column_name FROM (SELECT DISTINCT * FROM enrollments) WHERE employee_id IS NULL
UNION ALL
SELECT 'enrollments' AS table_name, CAST(employee_id AS VARCHAR) || '|' || CAST(course_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'course_id' AS column_name FROM (SELECT DISTINCT * FROM enrollments) WHERE course_id IS NULL
UNION ALL
SELECT 'enrollments' AS table_name, CAST(employee_id AS VARCHAR) || '|' || CAST(course_id AS VARCHAR) AS row_key, extracted_at AS extracted_at, 'status' AS column_name FROM (SELECT DISTINCT * FROM enrollments) WHERE status IS NULL
