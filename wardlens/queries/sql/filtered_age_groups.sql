SELECT filter_id, age_group, count(*) AS admissions
FROM selected_stays
WHERE age_group IS NOT NULL
GROUP BY ALL
