SELECT age_group,
       (admission_type IS NOT DISTINCT FROM 'Emergency')::INT AS is_emergency,
       count(*) AS stay_count,
       count(*) FILTER (readmitted_within_30_days = 1) AS readmission_count,
       100 * avg(readmitted_within_30_days) AS readmission_rate_pct
FROM patient_stays
GROUP BY ALL
