WITH cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT department_id, CAST(count(*) AS BIGINT) AS employees, CAST(sum(salary) AS DECIMAL(22,2)) AS payroll,
  CAST(sum(salary) AS DOUBLE) / count(*) AS mean_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM cur_emp GROUP BY 1
