SELECT filter_id,
       count(admission_id) AS total_admissions,
       coalesce(sum(mills), 0) / 1000 AS total_revenue,
       avg(length_of_stay) AS avg_length_of_stay,
       100 * avg(readmitted_within_30_days) AS readmission_rate_pct
FROM saved_filters
LEFT JOIN selected_stays USING (filter_id)
GROUP BY filter_id
