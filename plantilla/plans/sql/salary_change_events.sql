WITH s AS (SELECT DISTINCT ON (employee_id, extracted_at) employee_id, extracted_at, salary FROM employees),
l AS (SELECT *, lag(salary) OVER (PARTITION BY employee_id ORDER BY extracted_at) AS old_salary,
             row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at) AS n FROM s)
SELECT employee_id, extracted_at AS changed_at, old_salary, salary AS new_salary,
       CAST(salary - old_salary AS DOUBLE) / CAST(old_salary AS DOUBLE) * 100 AS change_pct
FROM l WHERE n > 1 AND salary IS DISTINCT FROM old_salary
