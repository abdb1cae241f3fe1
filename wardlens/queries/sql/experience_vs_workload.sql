WITH workloads AS (
    SELECT d.doctor_id, d.department_id, d.years_experience, count(admission_id) AS workload
    FROM doctors d
    LEFT JOIN admissions USING (doctor_id)
    WHERE years_experience IS NOT NULL
    GROUP BY ALL
)
SELECT department_id, department_name,
       count(*) AS doctor_count, avg(years_experience) AS avg_experience, avg(workload) AS avg_workload,
       if(count(DISTINCT years_experience) > 1 AND count(DISTINCT workload) > 1,
          round(corr(years_experience, workload), 6), NULL) AS correlation
FROM workloads
JOIN departments USING (department_id)
GROUP BY ALL
