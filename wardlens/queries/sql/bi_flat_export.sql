SELECT s.admission_id, s.patient_id, s.doctor_id, s.department_id, diagnosis, admission_type, admission_date,
       discharge_date, length_of_stay, billing_amount, insurance_type, discharge_status, readmitted_within_30_days,
       department_name, doctor_name, years_experience, consultation_fee,
       name AS patient_name, age, age_group, gender, city, blood_group,
       monthname(admission_date) AS admission_month_name,
       year(admission_date)::INT AS admission_year,
       if(readmitted_within_30_days = 1, 'Yes', 'No') AS readmitted_flag
FROM explored_stays s
JOIN doctors USING (doctor_id, department_id)
