WITH cur_rev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY extracted_at DESC) AS rn FROM reviews) WHERE rn = 1), cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1)
SELECT e.department_id, CAST(year(r.review_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS reviews,
       avg(CAST(r.score AS DOUBLE)) AS mean_score, min(r.score) AS min_score, max(r.score) AS max_score
FROM cur_rev r JOIN cur_emp e USING (employee_id) WHERE r.score BETWEEN 1 AND 5 GROUP BY 1, 2
