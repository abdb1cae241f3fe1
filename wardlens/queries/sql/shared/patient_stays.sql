SELECT s.*, p.row_seq AS patient_row_seq, p.name, p.age, p.age_group, p.gender, p.city, p.blood_group
FROM cleaned_stays s
JOIN cleaned_patients p USING (patient_id)
