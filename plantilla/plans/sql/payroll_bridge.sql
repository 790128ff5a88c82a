WITH emp AS (
  SELECT employee_id, hire_date FROM employees
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) = 1
), term AS (
  SELECT employee_id, last_day FROM terminations
  QUALIFY row_number() OVER (PARTITION BY termination_id ORDER BY extracted_at DESC) = 1
), gone AS (
  SELECT employee_id, max(last_day) AS last_day FROM emp JOIN term USING (employee_id) WHERE last_day >= hire_date GROUP BY ALL
), days AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS day
), known AS (
  SELECT day, e.* FROM days JOIN employees e ON e.extracted_at <= day + INTERVAL 1 HOUR
  QUALIFY row_number() OVER (PARTITION BY day, employee_id ORDER BY extracted_at DESC) = 1
), staff AS (
  SELECT day, employee_id, department_id AS dept, salary FROM known LEFT JOIN gone USING (employee_id)
  WHERE hire_date < day AND (last_day IS NULL OR last_day >= day)
), both_ends AS (
  SELECT coalesce(a.day, CAST(b.day - INTERVAL 1 MONTH AS DATE)) AS month, a.dept AS d0, a.salary AS s0, b.dept AS d1, b.salary AS s1
  FROM staff a FULL JOIN staff b ON a.employee_id = b.employee_id AND b.day = a.day + INTERVAL 1 MONTH
), sides AS (
  SELECT DISTINCT month, unnest([d0, d1]) AS department_id FROM both_ends
)
SELECT department_id, s.month,
  coalesce(sum(s0) FILTER (d0 = department_id), 0) AS opening,
  coalesce(sum(s1) FILTER (d1 = department_id AND d0 IS NULL), 0) AS joiners,
  coalesce(sum(s0) FILTER (d0 = department_id AND d1 IS NULL), 0) AS leavers,
  coalesce(sum(s1 - s0) FILTER (d0 = department_id AND d1 = department_id), 0) AS pay_changes,
  coalesce(sum(s1) FILTER (d1 = department_id AND d0 <> department_id), 0) AS transfers_in,
  coalesce(sum(s0) FILTER (d0 = department_id AND d1 <> department_id), 0) AS transfers_out,
  coalesce(sum(s1) FILTER (d1 = department_id), 0) AS closing
FROM sides s JOIN both_ends b ON b.month = s.month AND department_id IN (d0, d1)
WHERE department_id IS NOT NULL AND s.month BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
GROUP BY ALL
