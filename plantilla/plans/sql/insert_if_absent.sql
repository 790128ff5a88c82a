SELECT employee_id, course_id, score, completed_on, status, comments, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id, course_id ORDER BY extracted_at) AS n FROM enrollments) WHERE n = 1
