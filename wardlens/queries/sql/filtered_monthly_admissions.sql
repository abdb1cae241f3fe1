SELECT filter_id, strftime(admission_date, '%Y-%m') AS month, count(*) AS admissions
FROM selected_stays
GROUP BY ALL
