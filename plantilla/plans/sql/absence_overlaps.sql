WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date)
SELECT a.absence_id, a.employee_id, CAST(count(*) AS BIGINT) AS overlaps
FROM spells a JOIN spells b ON a.employee_id = b.employee_id AND a.absence_id <> b.absence_id
  AND a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY 1, 2
