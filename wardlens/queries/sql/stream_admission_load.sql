SELECT s.*, department_name
FROM tidied_stays s
LEFT JOIN departments USING (department_id)
