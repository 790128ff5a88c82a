WITH cur_rev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY extracted_at DESC) AS rn FROM reviews) WHERE rn = 1), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT employee_id, department_id, hire_date FROM cur_emp e
WHERE hire_date <= DATE '2024-06-30'
  AND NOT EXISTS (SELECT 1 FROM cur_rev r WHERE r.employee_id = e.employee_id AND year(r.review_date) = 2024)
