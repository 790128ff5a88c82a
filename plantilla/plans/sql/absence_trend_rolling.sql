WITH cur_abs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) AS rn FROM absences) WHERE rn = 1),
spells AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM cur_abs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date),
months AS (SELECT CAST(m AS DATE) AS month FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS m)),
t AS (SELECT m.month, CAST(coalesce(sum(s.days), 0) AS BIGINT) AS absence_days
      FROM months m LEFT JOIN spells s ON date_trunc('month', s.start_date) = m.month GROUP BY 1)
SELECT month, absence_days, CAST(avg(absence_days) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_3m FROM t
