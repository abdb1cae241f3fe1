SELECT s.*, d.department_name
FROM patient_stays s
JOIN departments d USING (department_id)
