WITH s AS (SELECT DISTINCT ON (employee_id, course_id, extracted_at) employee_id, course_id, extracted_at, lower(trim(status)) AS to_status FROM enrollments),
l AS (SELECT *, lag(to_status) OVER w AS from_status, lag(extracted_at) OVER w AS prev_at FROM s
      WINDOW w AS (PARTITION BY employee_id, course_id ORDER BY extracted_at))
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions,
       avg(epoch(extracted_at) - epoch(prev_at)) / 86400.0 AS mean_days
FROM l WHERE prev_at IS NOT NULL AND to_status IS DISTINCT FROM from_status GROUP BY 1, 2
