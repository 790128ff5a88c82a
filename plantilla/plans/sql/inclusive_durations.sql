WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date)
SELECT 'absences' AS table_name, absence_id AS row_id, start_date, end_date, CAST(end_date - start_date + 1 AS INTEGER) AS days,
       total_days AS stored, CAST(end_date - start_date + 1 AS INTEGER) = total_days AS matches FROM cur_abs
UNION ALL
SELECT 'courses', course_id, start_date, end_date, CAST(end_date - start_date + 1 AS INTEGER), duration_days,
       CAST(end_date - start_date + 1 AS INTEGER) = duration_days FROM courses
