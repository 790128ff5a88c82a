WITH cur_enr AS (
  SELECT * EXCLUDE (rn), coalesce(lower(trim(status)) = 'completada', false) AS completed FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, course_id ORDER BY extracted_at DESC) AS rn FROM enrollments) WHERE rn = 1), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT m.employee_id, m.department_id, CAST(count(e.course_id) AS BIGINT) AS open_enrollments
FROM cur_emp m LEFT JOIN cur_enr e ON e.employee_id = m.employee_id AND NOT e.completed
WHERE NOT EXISTS (SELECT 1 FROM cur_enr x WHERE x.employee_id = m.employee_id AND x.completed)
GROUP BY 1, 2
