WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1),
t AS (SELECT s.* FROM spells s JOIN cur_emp e USING (employee_id)
      WHERE lower(nfc_normalize(trim(s.absence_type))) <> 'vacaciones')
SELECT employee_id, CAST(year(start_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS spells,
       CAST(sum(days) AS BIGINT) AS days, CAST(count(*) * count(*) * sum(days) AS BIGINT) AS bradford
FROM t GROUP BY 1, 2
