WITH emp AS (
  SELECT employee_id, department_id, hire_date FROM employees
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) = 1
), term AS (
  SELECT employee_id, last_day FROM terminations
  QUALIFY row_number() OVER (PARTITION BY termination_id ORDER BY extracted_at DESC) = 1
), staff AS (
  SELECT e.department_id, e.hire_date, max(t.last_day) AS last_day
  FROM emp e LEFT JOIN term t ON t.employee_id = e.employee_id AND t.last_day >= e.hire_date
  GROUP BY e.employee_id, e.department_id, e.hire_date
), months AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
), counted AS (
  SELECT department_id, month,
    count(*) FILTER (hire_date < month AND (last_day IS NULL OR last_day >= month)) AS headcount_start,
    count(*) FILTER (date_trunc('month', hire_date) = month) AS hires,
    count(*) FILTER (date_trunc('month', last_day) = month) AS leavers
  FROM staff CROSS JOIN months GROUP BY ALL
)
SELECT *, headcount_start + hires - leavers AS headcount_end,
  (headcount_start + headcount_end) / 2 AS average_headcount,
  CASE WHEN headcount_start + headcount_end > 0 THEN leavers / average_headcount END AS turnover_rate
FROM counted WHERE headcount_start > 0 OR hires > 0 OR leavers > 0
