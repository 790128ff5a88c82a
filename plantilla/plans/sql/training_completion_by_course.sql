WITH cur_enr AS (
  SELECT * EXCLUDE (rn), coalesce(lower(trim(status)) = 'completada', false) AS completed FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, course_id ORDER BY extracted_at DESC) AS rn FROM enrollments) WHERE rn = 1)
SELECT e.course_id, c.name, CAST(count(*) AS BIGINT) AS enrolled, CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE completed) AS DOUBLE) / count(*) AS completion_rate,
       avg(CAST(score AS DOUBLE)) FILTER (WHERE completed) AS mean_score
FROM cur_enr e LEFT JOIN courses c USING (course_id) GROUP BY 1, 2
