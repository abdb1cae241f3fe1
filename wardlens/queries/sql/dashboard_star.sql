SELECT admission_id, patient_row_seq, patient_id, doctor_id, department_id, diagnosis, admission_type, admission_date,
       discharge_date, length_of_stay, billing_amount, insurance_type, discharge_status, readmitted_within_30_days,
       department_name, doctor_name, age, age_group, gender, city
FROM star_stays
