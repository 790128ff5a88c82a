WITH cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1),
y AS (SELECT datesub('year', hire_date, DATE '2025-01-01') AS t, datesub('year', birth_date, DATE '2025-01-01') AS a FROM cur_emp)
SELECT CASE WHEN t < 1 THEN '0-1' WHEN t < 3 THEN '1-3' WHEN t < 5 THEN '3-5' WHEN t < 10 THEN '5-10' ELSE '10+' END AS tenure_band,
       CASE WHEN a < 25 THEN '<25' WHEN a < 35 THEN '25-34' WHEN a < 45 THEN '35-44' WHEN a < 55 THEN '45-54' ELSE '55+' END AS age_band,
       CAST(count(*) AS BIGINT) AS employees
FROM y GROUP BY 1, 2
