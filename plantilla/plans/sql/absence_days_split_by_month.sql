WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date)
SELECT absence_id, employee_id, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days
FROM spells, LATERAL (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS d)
GROUP BY 1, 2, 3
