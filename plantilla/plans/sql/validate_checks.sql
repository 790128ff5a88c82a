WITH p AS (SELECT DISTINCT * FROM positions), a AS (SELECT DISTINCT * FROM absences), r AS (SELECT DISTINCT * FROM reviews),
c AS (SELECT DISTINCT * FROM courses), e AS (SELECT DISTINCT * FROM enrollments)
SELECT 'positions' AS table_name, CAST(position_id AS VARCHAR) AS row_key, CAST(NULL AS TIMESTAMP) AS extracted_at, 'max_salary >= min_salary' AS rule FROM p WHERE NOT (max_salary >= min_salary)
UNION ALL SELECT 'absences', CAST(absence_id AS VARCHAR), extracted_at, 'end_date >= start_date' FROM a WHERE NOT (end_date >= start_date)
UNION ALL SELECT 'reviews', CAST(review_id AS VARCHAR), extracted_at, 'score between 1 and 5' FROM r WHERE NOT (score BETWEEN 1 AND 5)
UNION ALL SELECT 'courses', CAST(course_id AS VARCHAR), NULL, 'end_date >= start_date' FROM c WHERE NOT (end_date >= start_date)
UNION ALL SELECT 'enrollments', employee_id || '|' || CAST(course_id AS VARCHAR), extracted_at, 'score between 0 and 100' FROM e WHERE NOT (score BETWEEN 0 AND 100)
