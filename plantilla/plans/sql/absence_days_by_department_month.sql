WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT e.department_id, CAST(date_trunc('month', s.start_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS absences, CAST(sum(s.days) AS BIGINT) AS absence_days,
       CAST(count(DISTINCT s.employee_id) AS BIGINT) AS employees
FROM spells s JOIN cur_emp e USING (employee_id)
GROUP BY 1, 2
