WITH
o AS (SELECT DISTINCT office_code FROM offices), d AS (SELECT DISTINCT department_id FROM departments),
cd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY extracted_at DESC) rn FROM departments) WHERE rn = 1),
ce AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) rn FROM employees) WHERE rn = 1),
ca AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY absence_id ORDER BY extracted_at DESC) rn FROM absences) WHERE rn = 1),
cr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY extracted_at DESC) rn FROM reviews) WHERE rn = 1),
cn AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, course_id ORDER BY extracted_at DESC) rn FROM enrollments) WHERE rn = 1)
SELECT 'departments' AS table_name, 'office_code' AS column_name, department_id AS row_key, office_code AS value FROM cd WHERE office_code IS NOT NULL AND office_code NOT IN (SELECT office_code FROM o)
UNION ALL SELECT 'employees', 'office_code', employee_id, office_code FROM ce WHERE office_code IS NOT NULL AND office_code NOT IN (SELECT office_code FROM o)
UNION ALL SELECT 'employees', 'department_id', employee_id, department_id FROM ce WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM d)
UNION ALL SELECT 'employees', 'position_id', employee_id, CAST(position_id AS VARCHAR) FROM ce WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM positions)
UNION ALL SELECT 'employees', 'manager_id', employee_id, manager_id FROM ce WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM ce)
UNION ALL SELECT 'absences', 'employee_id', CAST(absence_id AS VARCHAR), employee_id FROM ca WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM ce)
UNION ALL SELECT 'reviews', 'employee_id', CAST(review_id AS VARCHAR), employee_id FROM cr WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM ce)
UNION ALL SELECT 'reviews', 'reviewer_id', CAST(review_id AS VARCHAR), reviewer_id FROM cr WHERE reviewer_id IS NOT NULL AND reviewer_id NOT IN (SELECT employee_id FROM ce)
UNION ALL SELECT 'enrollments', 'employee_id', employee_id || '|' || CAST(course_id AS VARCHAR), employee_id FROM cn WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM ce)
UNION ALL SELECT 'enrollments', 'course_id', employee_id || '|' || CAST(course_id AS VARCHAR), CAST(course_id AS VARCHAR) FROM cn WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
