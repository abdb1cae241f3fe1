SELECT department_name,
       count(*) AS total_admissions,
       coalesce(sum(billing_amount), 0)::DOUBLE AS billed,
       avg(length_of_stay) AS avg_length_of_stay,
       100 * avg(readmitted_within_30_days) AS readmission_rate_pct
FROM tidied_stays
JOIN departments USING (department_id)
GROUP BY ALL
