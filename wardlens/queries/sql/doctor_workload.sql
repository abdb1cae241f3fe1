SELECT doctor_name, years_experience, count(admission_id) AS patients_handled
FROM doctors
LEFT JOIN admissions USING (doctor_id)
GROUP BY ALL
ORDER BY years_experience DESC NULLS LAST, doctor_name
