WITH cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1),
cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (SELECT *, end_date - start_date + 1 AS days FROM cur_abs WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date),
cur_rev AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY extracted_at DESC) AS rn FROM reviews) WHERE rn = 1),
last_rev AS (
  SELECT employee_id, review_date, score FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC, review_id DESC) AS n FROM cur_rev) WHERE n = 1),
cur_enr AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, course_id ORDER BY extracted_at DESC) AS rn FROM enrollments) WHERE rn = 1)
SELECT e.employee_id, e.department_id, e.office_code,
  CAST((SELECT count(*) FROM spells s WHERE s.employee_id = e.employee_id) AS BIGINT) AS absences,
  CAST((SELECT coalesce(sum(days), 0) FROM spells s WHERE s.employee_id = e.employee_id) AS BIGINT) AS absence_days,
  l.review_date AS last_review_date, l.score AS last_score,
  CAST((SELECT count(*) FROM cur_enr c WHERE c.employee_id = e.employee_id AND coalesce(lower(trim(c.status)) = 'completada', false)) AS BIGINT) AS courses_completed,
  CAST((SELECT count(*) FROM cur_enr c WHERE c.employee_id = e.employee_id AND NOT coalesce(lower(trim(c.status)) = 'completada', false)) AS BIGINT) AS courses_open
FROM cur_emp e LEFT JOIN last_rev l USING (employee_id)
