WITH cur_enr AS (
  SELECT * EXCLUDE (rn), coalesce(lower(trim(status)) = 'completada', false) AS completed FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, course_id ORDER BY extracted_at DESC) AS rn FROM enrollments) WHERE rn = 1) SELECT * EXCLUDE (completed) FROM cur_enr
