SELECT coalesce(sum(mills), 0) / 1000 AS total_revenue,
       avg(length_of_stay) AS avg_length_of_stay,
       100 * avg(readmitted_within_30_days) AS readmission_rate_pct,
       (SELECT department_name FROM explored_stays
        GROUP BY department_name
        ORDER BY coalesce(sum(mills), 0) DESC, department_name
        LIMIT 1) AS top_department
FROM explored_stays
