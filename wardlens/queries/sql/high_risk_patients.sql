SELECT patient_id, name, age,
       count(*) AS total_admissions,
       count(*) FILTER (readmitted_within_30_days = 1) AS readmission_count
FROM patient_stays
GROUP BY ALL
HAVING count(*) > 1
ORDER BY readmission_count DESC, total_admissions DESC, patient_id, name NULLS FIRST, age NULLS FIRST
LIMIT 15
