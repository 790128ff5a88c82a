WITH states AS (
  SELECT DISTINCT extracted_at AS run_ts, absence_id,
    CASE WHEN end_date >= start_date THEN {'employee_id': employee_id, 'start_date': start_date, 'absence_type': absence_type,
      'days': CAST(end_date - start_date + 1 AS INTEGER), 'justified': justified} END AS entry_now
  FROM absences
), steps AS (
  SELECT *, lag(entry_now) OVER (PARTITION BY absence_id ORDER BY run_ts) AS entry_before FROM states
), entries AS (
  SELECT run_ts, absence_id, 1 AS entry, entry_now AS v FROM steps WHERE entry_now IS DISTINCT FROM entry_before AND entry_now IS NOT NULL
  UNION ALL
  SELECT run_ts, absence_id, -1, entry_before FROM steps WHERE entry_now IS DISTINCT FROM entry_before AND entry_before IS NOT NULL
)
SELECT run_ts, absence_id, entry, v.employee_id, v.start_date, v.absence_type, v.days, v.justified FROM entries
