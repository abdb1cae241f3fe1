SELECT department_name, discharge_status, count(*) AS count_cases
FROM admissions
JOIN departments USING (department_id)
GROUP BY ALL
ORDER BY department_name, count_cases DESC, discharge_status NULLS FIRST
