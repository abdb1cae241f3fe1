-- Each day on which a patient was admitted is paired with all stays of that patient's history.
SELECT admission_id, patient_id, h.* EXCLUDE (patient_id, admission_date)
FROM admissions
JOIN (
    SELECT patient_id, admission_date,
           count(age) AS prior_stays,
           min(age)::INT AS days_since_discharge,
           count(*) FILTER (age <= 365) AS recent_stays,
           count(*) FILTER (age <= 365 AND admission_type = 'Emergency') AS recent_emergencies,
           coalesce(sum(length_of_stay) FILTER (age <= 365), 0)::BIGINT AS recent_bed_days,
           count(DISTINCT diagnosis) FILTER (age <= 365) AS recent_diagnoses
    FROM (
        SELECT d.*, d.admission_date - e.discharge_date AS age, e.admission_type, e.length_of_stay, e.diagnosis
        FROM (SELECT DISTINCT patient_id, admission_date FROM admissions) d
        LEFT JOIN tidied_stays e
          ON e.patient_id = d.patient_id AND e.admission_date < d.admission_date AND e.discharge_date <= d.admission_date
    )
    GROUP BY patient_id, admission_date
) h USING (patient_id, admission_date)
