SELECT admission_id, patient_id, doctor_id, department_id, diagnosis, admission_type, admission_date, discharge_date,
       (CASE WHEN discharge_date < admission_date THEN 1 ELSE discharge_date - admission_date END)::INT AS length_of_stay,
       billing_amount, nullif(insurance_type, 'None') AS insurance_type, discharge_status,
       (readmitted_within_30_days IS NOT DISTINCT FROM 1)::INT AS readmitted_within_30_days
FROM admissions
