SELECT employee_id, CAST(row_number() OVER (ORDER BY employee_id) AS BIGINT) AS employee_sk
FROM (SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL)
