WITH cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT r.manager_id, CAST(count(*) AS BIGINT) AS direct_reports,
       bool_or(m.employee_id IS NOT NULL) AS manager_known
FROM cur_emp r LEFT JOIN cur_emp m ON m.employee_id = r.manager_id
WHERE r.manager_id IS NOT NULL AND r.manager_id <> r.employee_id GROUP BY 1
