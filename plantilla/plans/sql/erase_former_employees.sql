WITH emp AS (
  SELECT * FROM employees QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) = 1
), term AS (
  SELECT employee_id, last_day FROM terminations
  QUALIFY row_number() OVER (PARTITION BY termination_id ORDER BY extracted_at DESC) = 1
), gone AS (
  SELECT employee_id FROM emp JOIN term USING (employee_id) WHERE last_day >= hire_date
  GROUP BY employee_id HAVING max(last_day) < DATE '2024-01-01'
), states AS (
  SELECT DISTINCT employee_id, extracted_at, first_name, last_name, birth_date,
    to_json([first_name, last_name, CAST(salary AS VARCHAR), department_id, office_code, manager_id]) AS tracked
  FROM employees
), versions AS (
  SELECT * FROM states QUALIFY lag(tracked) OVER (PARTITION BY employee_id ORDER BY extracted_at) IS DISTINCT FROM tracked
), held AS (
  SELECT employee_id, 'dim_employee' AS table_name FROM versions WHERE coalesce(first_name, last_name, CAST(birth_date AS VARCHAR)) IS NOT NULL
  UNION ALL SELECT employee_id, 'employees_current' FROM emp
  WHERE coalesce(first_name, last_name, CAST(birth_date AS VARCHAR), email, phone) IS NOT NULL
  UNION ALL SELECT employee_id, 'absences_current' FROM (
    SELECT * FROM absences QUALIFY row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) = 1) WHERE comments IS NOT NULL
  UNION ALL SELECT employee_id, 'reviews_current' FROM (
    SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY extracted_at DESC) = 1) WHERE comments IS NOT NULL
  UNION ALL SELECT employee_id, 'enrollments_current' FROM (
    SELECT * FROM enrollments QUALIFY row_number() OVER (PARTITION BY employee_id, course_id ORDER BY extracted_at DESC) = 1)
  WHERE comments IS NOT NULL
)
SELECT employee_id, table_name, count(*) AS rows FROM held SEMI JOIN gone USING (employee_id) GROUP BY ALL
