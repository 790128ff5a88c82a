WITH dates AS (
  SELECT extracted_at, unnest([start_date, end_date]) AS d FROM absences
  UNION ALL SELECT extracted_at, review_date FROM reviews
  UNION ALL SELECT extracted_at, completed_on FROM enrollments
), spans AS (
  SELECT extracted_at, min(d) AS lo, max(d) AS hi FROM dates GROUP BY extracted_at HAVING min(d) IS NOT NULL
), days AS (
  SELECT CAST(day AS DATE) AS date, min(extracted_at) AS added_at
  FROM spans, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day) GROUP BY 1
)
SELECT date, day(date) AS day, month(date) AS month, year(date) AS year, rpad(monthname(date), 9, ' ') AS month_name,
  quarter(date) AS quarter, isodow(date) AS iso_weekday, rpad(dayname(date), 9, ' ') AS day_name, isodow(date) > 5 AS is_weekend, added_at
FROM days
