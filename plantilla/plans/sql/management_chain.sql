WITH RECURSIVE cur_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn FROM employees) WHERE rn = 1),
walk(employee_id, cur, nxt, chain, status) AS (
  SELECT employee_id, employee_id, manager_id, CAST([] AS VARCHAR[]), CASE WHEN manager_id IS NULL THEN 'ok' END FROM cur_emp
  UNION ALL
  SELECT w.employee_id,
         CASE WHEN m.employee_id IS NOT NULL THEN m.employee_id ELSE w.cur END,
         m.manager_id,
         list_append(w.chain, w.nxt),
         CASE WHEN w.nxt = w.employee_id OR list_contains(w.chain, w.nxt) THEN 'cycle'
              WHEN m.employee_id IS NULL THEN 'broken'
              WHEN m.manager_id IS NULL THEN 'ok' END
  FROM walk w LEFT JOIN cur_emp m ON m.employee_id = w.nxt AND NOT (w.nxt = w.employee_id OR list_contains(w.chain, w.nxt))
  WHERE w.status IS NULL)
SELECT employee_id, status,
       CAST(CASE WHEN status = 'ok' THEN len(chain) WHEN status = 'broken' THEN len(chain) - 1 END AS INTEGER) AS depth,
       CASE WHEN status = 'ok' THEN cur END AS top_id, chain
FROM walk WHERE status IS NOT NULL
