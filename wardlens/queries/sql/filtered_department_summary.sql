SELECT filter_id, department_name,
       count(*) AS total_admissions,
       round_even(coalesce(sum(mills), 0) / 1000, 0) AS total_revenue,
       round_even(10 * sum(length_of_stay) / count(length_of_stay), 0) / 10 AS avg_stay,
       round_even(1000 * sum(readmitted_within_30_days) / count(*), 0) / 10 AS readmission_rate
FROM selected_stays
GROUP BY ALL
