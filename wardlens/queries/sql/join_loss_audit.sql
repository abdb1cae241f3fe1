SELECT admission_id, 'unknown_department' AS finding, billing_amount
FROM admissions ANTI JOIN departments USING (department_id)
UNION ALL
SELECT admission_id, 'no_doctor', billing_amount
FROM admissions ANTI JOIN doctors USING (doctor_id)
UNION ALL
SELECT admission_id, 'doctor_in_other_department', billing_amount
FROM admissions a JOIN doctors d ON d.doctor_id = a.doctor_id AND d.department_id <> a.department_id
UNION ALL
SELECT admission_id, 'unknown_patient', billing_amount
FROM admissions ANTI JOIN patients USING (patient_id)
UNION ALL
SELECT admission_id, 'patient_dropped', billing_amount
FROM admissions SEMI JOIN patients USING (patient_id) ANTI JOIN kept_patients USING (patient_id)
UNION ALL
SELECT admission_id, 'patient_repeated', billing_amount
FROM admissions
WHERE patient_id IN (SELECT patient_id FROM kept_patients GROUP BY patient_id HAVING count(*) > 1)
