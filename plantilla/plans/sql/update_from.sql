WITH cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1),
tgt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn
        FROM employees WHERE extracted_at <= TIMESTAMP '2024-01-01 01:00:00') WHERE rn = 1)
SELECT t.employee_id, t.first_name, t.last_name, t.birth_date, t.gender, t.marital_status, t.email, t.phone, t.hire_date,
       t.department_id, t.position_id,
       CASE WHEN c.employee_id IS NOT NULL THEN c.salary ELSE t.salary END AS salary,
       CASE WHEN c.employee_id IS NOT NULL THEN c.manager_id ELSE t.manager_id END AS manager_id, t.office_code
FROM tgt t LEFT JOIN cur_emp c USING (employee_id)
