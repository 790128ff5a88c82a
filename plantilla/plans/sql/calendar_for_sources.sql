WITH b AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT start_date AS d FROM absences UNION ALL SELECT end_date FROM absences UNION ALL SELECT review_date FROM reviews
    UNION ALL SELECT completed_on FROM enrollments UNION ALL SELECT start_date FROM courses UNION ALL SELECT end_date FROM courses)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
       rpad(strftime(date, '%B'), 9, ' ') AS month_name, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(isodow(date) AS INTEGER) AS iso_weekday, rpad(strftime(date, '%A'), 9, ' ') AS day_name,
       isodow(date) IN (6, 7) AS is_weekend
FROM days
