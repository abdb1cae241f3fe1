SELECT department_name,
       count(*) AS stay_count,
       count(*) FILTER (readmitted_within_30_days = 1) AS readmission_count,
       100 * readmission_count / stay_count AS readmission_rate_pct
FROM explored_stays
GROUP BY department_name
ORDER BY readmission_rate_pct DESC, department_name
