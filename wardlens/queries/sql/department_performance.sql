SELECT department_name,
       count(*) AS total_admissions,
       round(sum(mills) / 10) / 100 AS total_revenue,
       round(100 * sum(length_of_stay) / count(length_of_stay)) / 100 AS avg_length_of_stay,
       round(10000 * sum(readmitted_within_30_days) / count(*)) / 100 AS readmission_rate_pct
FROM cleaned_stays
JOIN departments USING (department_id)
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, department_name
