WITH cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT e.position_id, p.name, CAST(count(*) AS BIGINT) AS employees, CAST(median(CAST(e.salary AS DOUBLE)) AS DOUBLE) AS median_salary
FROM cur_emp e LEFT JOIN positions p USING (position_id) GROUP BY 1, 2
