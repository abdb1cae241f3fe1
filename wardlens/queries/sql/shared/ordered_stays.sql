SELECT *,
       lead(admission_id) OVER history AS next_admission_id,
       (lead(admission_date) OVER history - discharge_date)::INT AS days_to_next,
       lag(admission_id) OVER history AS previous_admission_id,
       (admission_date - lag(discharge_date) OVER history)::INT AS days_since_previous
FROM admissions
WINDOW history AS (PARTITION BY patient_id ORDER BY admission_date, admission_id)
