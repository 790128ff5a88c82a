WITH cur_enr AS (
  SELECT * EXCLUDE (rn), coalesce(lower(trim(status)) = 'completada', false) AS completed FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, course_id ORDER BY extracted_at DESC) AS rn FROM enrollments) WHERE rn = 1),
t AS (SELECT course_id, count(DISTINCT employee_id) AS enrolled FROM cur_enr GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY enrolled DESC, course_id) AS rank FROM t)
SELECT CAST(rank AS INTEGER) AS rank, r.course_id, c.name, CAST(enrolled AS BIGINT) AS enrolled
FROM r LEFT JOIN courses c USING (course_id) WHERE rank <= 20
