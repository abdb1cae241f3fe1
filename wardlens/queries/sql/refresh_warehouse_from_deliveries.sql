WITH winners AS (
    SELECT *
    FROM (
        SELECT * REPLACE (CASE WHEN update_id IS NULL THEN 'stored' ELSE 'update' END AS origin) FROM corrected_stays
        UNION ALL BY NAME
        SELECT *, 'delivery' AS origin FROM admission_records
    )
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY line_id NULLS FIRST) = 1
), people AS (
    SELECT patient_id
    FROM (SELECT * FROM patients UNION ALL BY NAME SELECT * FROM patient_records)
    QUALIFY row_number() OVER (PARTITION BY name, age, gender, city ORDER BY row_seq NULLS LAST, line_id) = 1
)
SELECT admission_id, patient_id, doctor_id, department_id, diagnosis, admission_type, admission_date, discharge_date,
       (CASE WHEN discharge_date < admission_date THEN 1 ELSE discharge_date - admission_date END)::INT AS length_of_stay,
       coalesce((billing_amount * 1000)::BIGINT,
                median((billing_amount * 1000)::BIGINT) OVER (PARTITION BY department_id)) / 1000 AS billing_amount,
       nullif(insurance_type, 'None') AS insurance_type, discharge_status,
       (readmitted_within_30_days IS NOT DISTINCT FROM 1)::INT AS readmitted_within_30_days,
       origin, coalesce(patient_rows, 0) AS patient_rows
FROM winners
LEFT JOIN (SELECT patient_id, count(*) AS patient_rows FROM people GROUP BY patient_id) USING (patient_id)
