WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date),
o AS (SELECT employee_id, start_date, end_date,
        max(end_date) OVER (PARTITION BY employee_id ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM spells),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_date > prev_end + 1 THEN 1 ELSE 0 END)
        OVER (PARTITION BY employee_id ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS grp FROM o)
SELECT employee_id, min(start_date) AS episode_start, max(end_date) AS episode_end,
       CAST(count(*) AS BIGINT) AS spells, CAST(max(end_date) - min(start_date) + 1 AS INTEGER) AS days
FROM g GROUP BY employee_id, grp
