WITH cur_rev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY extracted_at DESC) AS rn FROM reviews) WHERE rn = 1),
v AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC, review_id DESC) AS n FROM cur_rev)
SELECT employee_id, review_id, review_date, score, reviewer_id FROM v WHERE n = 1
