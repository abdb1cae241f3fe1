SELECT typed.department_id,
       CASE WHEN typed.discharge_date IS NULL THEN 'open_stay'
            WHEN typed.discharge_date < typed.admission_date THEN 'dates_reversed'
            WHEN typed.length_of_stay = cleaned.length_of_stay THEN 'agrees'
            WHEN typed.length_of_stay > cleaned.length_of_stay THEN 'typed_too_long'
            WHEN typed.length_of_stay < cleaned.length_of_stay THEN 'typed_too_short'
            ELSE 'not_typed' END AS finding,
       count(*) AS stay_count,
       sum(typed.length_of_stay)::BIGINT AS typed_days,
       sum(cleaned.length_of_stay)::BIGINT AS cleaned_days
FROM admissions typed
JOIN tidied_stays cleaned USING (admission_id)
GROUP BY ALL
