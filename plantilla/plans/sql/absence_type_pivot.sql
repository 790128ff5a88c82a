WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1),
t AS (SELECT e.department_id, lower(nfc_normalize(trim(s.absence_type))) AS ty, s.days FROM spells s JOIN cur_emp e USING (employee_id))
SELECT department_id,
  CAST(coalesce(sum(days) FILTER (WHERE ty = 'vacaciones'), 0) AS BIGINT) AS vacaciones_days,
  CAST(coalesce(sum(days) FILTER (WHERE ty = 'enfermedad'), 0) AS BIGINT) AS enfermedad_days,
  CAST(coalesce(sum(days) FILTER (WHERE ty = 'permiso personal'), 0) AS BIGINT) AS permiso_personal_days,
  CAST(coalesce(sum(days) FILTER (WHERE ty = 'licencia médica'), 0) AS BIGINT) AS licencia_medica_days,
  CAST(coalesce(sum(days) FILTER (WHERE ty NOT IN ('vacaciones', 'enfermedad', 'permiso personal', 'licencia médica')), 0) AS BIGINT) AS other_days
FROM t GROUP BY 1
