SELECT admission_id, patient_row_seq, age, length_of_stay, billing_amount, department_id,
       month(admission_date)::INT AS admission_month,
       (admission_type IS NOT DISTINCT FROM 'Emergency')::INT AS is_emergency,
       coalesce(gender, 'None') AS gender,
       coalesce(insurance_type, 'None') AS insurance_type,
       coalesce(discharge_status, 'None') AS discharge_status,
       readmitted_within_30_days AS label
FROM patient_stays
WHERE age IS NOT NULL AND length_of_stay IS NOT NULL AND billing_amount IS NOT NULL
