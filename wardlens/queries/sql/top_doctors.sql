SELECT doctor_name, department_name,
       count(*) AS patients_treated,
       round(sum(mills) / (10 * count(mills))) / 100 AS avg_bill_generated
FROM (doctors JOIN departments USING (department_id))
JOIN cleaned_stays USING (doctor_id)
GROUP BY ALL
ORDER BY patients_treated DESC, doctor_name, department_name
LIMIT 10
