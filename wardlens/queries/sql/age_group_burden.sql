SELECT age_group, count(*) AS total_admissions, round(sum(mills) / (10 * count(mills))) / 100 AS avg_bill
FROM patient_stays
GROUP BY ALL
ORDER BY total_admissions DESC, age_group NULLS FIRST
