WITH s AS (SELECT DISTINCT ON (employee_id, extracted_at) employee_id, extracted_at, department_id FROM employees),
l AS (SELECT *, lag(department_id) OVER (PARTITION BY employee_id ORDER BY extracted_at) AS from_department,
             row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at) AS n FROM s)
SELECT employee_id, extracted_at AS changed_at, from_department, department_id AS to_department
FROM l WHERE n > 1 AND department_id IS DISTINCT FROM from_department
