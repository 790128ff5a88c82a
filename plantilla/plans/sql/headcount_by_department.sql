WITH cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT department_id, CAST(count(*) AS BIGINT) AS headcount,
  CAST(count(*) FILTER (WHERE gender = 'Femenino') AS BIGINT) AS women,
  CAST(count(*) FILTER (WHERE gender = 'Masculino') AS BIGINT) AS men,
  CAST(count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('Femenino', 'Masculino')) AS BIGINT) AS other_or_unknown
FROM cur_emp GROUP BY 1
