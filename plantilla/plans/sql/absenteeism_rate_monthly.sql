WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1), days_covered AS (
  SELECT DISTINCT s.employee_id, CAST(d AS DATE) AS day
  FROM spells s JOIN cur_emp e USING (employee_id),
       LATERAL (SELECT unnest(generate_series(s.start_date, s.end_date, INTERVAL 1 DAY)) AS d)),
months AS (SELECT CAST(m AS DATE) AS month FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS m)),
hc AS (SELECT e.department_id, m.month, count(*) AS headcount FROM cur_emp e JOIN months m ON e.hire_date <= last_day(m.month) GROUP BY 1, 2),
ab AS (SELECT e.department_id, CAST(date_trunc('month', d.day) AS DATE) AS month, count(*) AS absent_days
       FROM days_covered d JOIN cur_emp e USING (employee_id) WHERE e.hire_date <= last_day(d.day) GROUP BY 1, 2)
SELECT hc.department_id, hc.month, CAST(hc.headcount AS BIGINT) AS headcount,
       CAST(coalesce(ab.absent_days, 0) AS BIGINT) AS absent_days,
       CAST(coalesce(ab.absent_days, 0) / (hc.headcount * day(last_day(hc.month))) AS DOUBLE) AS rate
FROM hc LEFT JOIN ab USING (department_id, month) WHERE hc.headcount > 0
