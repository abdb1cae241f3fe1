SELECT s.*, d.doctor_name
FROM explored_stays s
JOIN doctors d USING (doctor_id)
