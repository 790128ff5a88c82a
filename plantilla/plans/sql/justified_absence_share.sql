WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1),
t AS (SELECT e.department_id, lower(nfc_normalize(trim(s.absence_type))) AS absence_type, s.justified
      FROM spells s JOIN cur_emp e USING (employee_id))
SELECT department_id, absence_type, CAST(count(*) AS BIGINT) AS absences,
       CAST(count(*) FILTER (WHERE justified) AS BIGINT) AS justified_true,
       CAST(count(*) FILTER (WHERE NOT justified) AS BIGINT) AS justified_false,
       CAST(count(*) FILTER (WHERE justified IS NULL) AS BIGINT) AS justified_unknown,
       CAST(CASE WHEN count(justified) > 0 THEN count(*) FILTER (WHERE justified) / count(justified) END AS DOUBLE) AS share_justified
FROM t GROUP BY 1, 2
