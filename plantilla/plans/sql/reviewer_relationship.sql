WITH cur_rev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY extracted_at DESC) AS rn FROM reviews) WHERE rn = 1), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT r.review_id, r.employee_id, r.reviewer_id,
  CASE WHEN r.reviewer_id IS NULL THEN 'missing'
       WHEN r.reviewer_id = r.employee_id THEN 'self'
       WHEN r.reviewer_id = e.manager_id THEN 'manager'
       WHEN EXISTS (SELECT 1 FROM cur_emp k WHERE k.employee_id = r.reviewer_id) THEN 'other'
       ELSE 'unknown' END AS relation
FROM cur_rev r LEFT JOIN cur_emp e USING (employee_id)
