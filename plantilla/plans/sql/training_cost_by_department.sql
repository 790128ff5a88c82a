WITH cur_enr AS (
  SELECT * EXCLUDE (rn), coalesce(lower(trim(status)) = 'completada', false) AS completed FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, course_id ORDER BY extracted_at DESC) AS rn FROM enrollments) WHERE rn = 1), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT m.department_id, CAST(year(e.completed_on) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS trainings,
       CAST(count(DISTINCT e.employee_id) AS BIGINT) AS employees, CAST(sum(c.cost) AS DECIMAL(22,2)) AS total_cost
FROM cur_enr e JOIN cur_emp m USING (employee_id) JOIN courses c USING (course_id)
WHERE e.completed AND e.completed_on IS NOT NULL GROUP BY 1, 2
