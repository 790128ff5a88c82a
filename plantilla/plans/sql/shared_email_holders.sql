WITH current AS (
  SELECT employee_id, lower(trim(email)) AS email_key FROM employees WHERE true
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) = 1
)
SELECT email_key, employee_id, count(*) OVER (PARTITION BY email_key) AS employees
FROM current WHERE email_key IS NOT NULL
QUALIFY employees > 1
