WITH cur_rev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY extracted_at DESC) AS rn FROM reviews) WHERE rn = 1),
v AS (SELECT *, lag(score) OVER (PARTITION BY employee_id ORDER BY review_date, review_id) AS previous_score FROM cur_rev WHERE score BETWEEN 1 AND 5)
SELECT review_id, employee_id, review_date, previous_score, score, CAST(score - previous_score AS DECIMAL(4,2)) AS delta
FROM v WHERE previous_score IS NOT NULL
