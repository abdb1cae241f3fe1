SELECT diagnosis,
       count(*) AS occurrence_count,
       round(sum(mills) / (10 * count(mills))) / 100 AS avg_bill,
       round(100 * sum(length_of_stay) / count(length_of_stay)) / 100 AS avg_stay_days
FROM cleaned_stays
GROUP BY ALL
ORDER BY occurrence_count DESC, diagnosis NULLS FIRST
LIMIT 10
