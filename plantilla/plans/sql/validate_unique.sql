SELECT 'offices' AS table_name, 'primary_key' AS rule, value, CAST(sum(n) AS BIGINT) AS records FROM (SELECT CAST(office_code AS VARCHAR) AS value, count(*) AS n FROM (SELECT DISTINCT * FROM offices) GROUP BY office_code, extracted_at, value HAVING count(*) > 1) GROUP BY value
UNION ALL
SELECT 'departments' AS table_name, 'primary_key' AS rule, value, CAST(sum(n) AS BIGINT) AS records FROM (SELECT CAST(department_id AS VARCHAR) AS value, count(*) AS n FROM (SELECT DISTINCT * FROM departments) GROUP BY department_id, extracted_at, value HAVING count(*) > 1) GROUP BY value
UNION ALL
SELECT 'positions' AS table_name, 'primary_key' AS rule, value, CAST(sum(n) AS BIGINT) AS records FROM (SELECT CAST(position_id AS VARCHAR) AS value, count(*) AS n FROM (SELECT DISTINCT * FROM positions) GROUP BY position_id, value HAVING count(*) > 1) GROUP BY value
UNION ALL
SELECT 'employees' AS table_name, 'primary_key' AS rule, value, CAST(sum(n) AS BIGINT) AS records FROM (SELECT CAST(employee_id AS VARCHAR) AS value, count(*) AS n FROM (SELECT DISTINCT * FROM employees) GROUP BY employee_id, extracted_at, value HAVING count(*) > 1) GROUP BY value
UNION ALL
SELECT 'absences' AS table_name, 'primary_key' AS rule, value, CAST(sum(n) AS BIGINT) AS records FROM (SELECT CAST(absence_id AS VARCHAR) AS value, count(*) AS n FROM (SELECT DISTINCT * FROM absences) GROUP BY absence_id, extracted_at, value HAVING count(*) > 1) GROUP BY value
UNION ALL
SELECT 'reviews' AS table_name, 'primary_key' AS rule, value, CAST(sum(n) AS BIGINT) AS records FROM (SELECT CAST(review_id AS VARCHAR) AS value, count(*) AS n FROM (SELECT DISTINCT * FROM reviews) GROUP BY review_id, extracted_at, value HAVING count(*) > 1) GROUP BY value
UNION ALL
SELECT 'courses' AS table_name, 'primary_key' AS rule, value, CAST(sum(n) AS BIGINT) AS records FROM (SELECT CAST(course_id AS VARCHAR) AS value, count(*) AS n FROM (SELECT DISTINCT * FROM courses) GROUP BY course_id, value HAVING count(*) > 1) GROUP BY value
UNION ALL
SELECT 'enrollments' AS table_name, 'primary_key' AS rule, value, CAST(sum(n) AS BIGINT) AS records FROM (SELECT CAST(employee_id AS VARCHAR) || '|' || CAST(course_id AS VARCHAR) AS value, count(*) AS n FROM (SELECT DISTINCT * FROM enrollments) GROUP BY employee_id, course_id, extracted_at, value HAVING count(*) > 1) GROUP BY value
UNION ALL
SELECT 'employees', 'email', email, CAST(count(DISTINCT employee_id) AS BIGINT) FROM (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT employee_id) > 1
