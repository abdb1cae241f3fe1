SELECT admission_date.strftime('%Y-%m') AS month, count(*) AS admissions_count, round(sum(mills) / 10) / 100 AS revenue
FROM cleaned_stays
GROUP BY ALL
ORDER BY ALL
