WITH cur_rev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY extracted_at DESC) AS rn FROM reviews) WHERE rn = 1) SELECT * FROM cur_rev
