WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (SELECT * FROM cur_abs WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date),
states AS (
  SELECT DISTINCT ON (employee_id, extracted_at) employee_id, extracted_at, first_name, last_name,
         CAST(salary AS DECIMAL(12,2)) AS salary, department_id, office_code, manager_id
  FROM employees),
marked AS (
  SELECT *, row_number() OVER w AS n,
         lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(salary) OVER w AS p3,
         lag(department_id) OVER w AS p4, lag(office_code) OVER w AS p5, lag(manager_id) OVER w AS p6
  FROM states WINDOW w AS (PARTITION BY employee_id ORDER BY extracted_at)),
versions AS (
  SELECT employee_id, extracted_at AS valid_from, department_id, office_code,
         lead(extracted_at) OVER (PARTITION BY employee_id ORDER BY extracted_at) AS valid_to,
         row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at) AS k
  FROM marked
  WHERE n = 1 OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2 OR salary IS DISTINCT FROM p3
     OR department_id IS DISTINCT FROM p4 OR office_code IS DISTINCT FROM p5 OR manager_id IS DISTINCT FROM p6)
SELECT s.absence_id, s.employee_id, s.start_date, v.valid_from AS employee_valid_from, v.department_id, v.office_code
FROM spells s JOIN versions v ON v.employee_id = s.employee_id
 AND (v.k = 1 OR v.valid_from <= CAST(s.start_date AS TIMESTAMP))
 AND CAST(s.start_date AS TIMESTAMP) < coalesce(v.valid_to, TIMESTAMP '9999-12-31')
