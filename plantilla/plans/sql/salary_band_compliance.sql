WITH cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT e.employee_id, e.position_id, e.salary, p.min_salary, p.max_salary,
       CAST(CASE WHEN e.salary > p.max_salary THEN e.salary - p.max_salary ELSE e.salary - p.min_salary END AS DECIMAL(11,2)) AS deviation
FROM cur_emp e JOIN positions p USING (position_id) WHERE e.salary < p.min_salary OR e.salary > p.max_salary
