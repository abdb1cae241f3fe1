SELECT *,
       CASE WHEN age > 120 THEN NULL
            WHEN age > 65 THEN 'Senior'
            WHEN age > 50 THEN 'Middle Age'
            WHEN age > 35 THEN 'Adult'
            WHEN age > 19 THEN 'Young Adult'
            WHEN age > 12 THEN 'Teen'
            WHEN age > 0 THEN 'Child' END AS age_group
FROM (
    SELECT row_seq, patient_id, name,
           CASE WHEN age < 0 THEN (SELECT median(age::DOUBLE) FROM kept_patients WHERE age >= 0) ELSE age END AS age,
           gender, coalesce(blood_group, 'Unknown') AS blood_group, city, coalesce(phone, 'Unknown') AS phone,
           registration_date
    FROM kept_patients
)
