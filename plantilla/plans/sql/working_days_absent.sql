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
       LATERAL (SELECT unnest(generate_series(s.start_date, s.end_date, INTERVAL 1 DAY)) AS d))
SELECT employee_id, CAST(year(day) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS working_days
FROM days_covered WHERE isodow(day) BETWEEN 1 AND 5 GROUP BY 1, 2
