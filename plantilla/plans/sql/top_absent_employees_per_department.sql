WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1),
t AS (SELECT e.department_id, s.employee_id, sum(s.days) AS absence_days FROM spells s JOIN cur_emp e USING (employee_id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY absence_days DESC, employee_id) AS rank FROM t)
SELECT department_id, CAST(rank AS INTEGER) AS rank, employee_id, CAST(absence_days AS BIGINT) AS absence_days FROM r WHERE rank <= 10
