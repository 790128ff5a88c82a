WITH cur_rev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY extracted_at DESC) AS rn FROM reviews) WHERE rn = 1)
SELECT reviewer_id, CAST(year(review_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS employees, avg(CAST(score AS DOUBLE)) AS mean_score
FROM cur_rev WHERE score BETWEEN 1 AND 5 AND reviewer_id IS NOT NULL GROUP BY 1, 2
