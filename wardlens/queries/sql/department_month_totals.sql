SELECT department_name, month,
       count(*) AS total_admissions,
       count(*) FILTER (readmitted_within_30_days = 1) AS readmissions,
       count(DISTINCT patient_id) AS total_patients,
       coalesce(sum(mills), 0) / 1000 AS total_revenue
FROM (SELECT *, strftime(admission_date, '%Y-%m') AS month FROM star_stays)
GROUP BY CUBE (department_name, month)
HAVING count(*) > 0
