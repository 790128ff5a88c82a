WITH months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS m)),
st AS (SELECT m.month_end, e.*, row_number() OVER (PARTITION BY m.month_end, e.employee_id ORDER BY e.extracted_at DESC) AS rn
       FROM months m JOIN employees e ON e.extracted_at <= CAST(m.month_end AS TIMESTAMP) + INTERVAL '23 hours 59 minutes 59 seconds')
SELECT month_end, department_id, CAST(count(*) AS BIGINT) AS headcount FROM st
WHERE rn = 1 AND hire_date <= month_end GROUP BY 1, 2
