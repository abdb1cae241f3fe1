SELECT count(DISTINCT patient_id) AS total_patients,
       count(*) AS total_admissions,
       round(sum(mills) / 10) / 100 AS total_revenue,
       round(sum(mills) / (10 * count(mills))) / 100 AS avg_bill_per_admission,
       round(100 * sum(length_of_stay) / count(length_of_stay)) / 100 AS avg_length_of_stay
FROM cleaned_stays
