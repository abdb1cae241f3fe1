SELECT insurance_type,
       count(*) AS admissions_count,
       round(sum(mills) / (10 * count(mills))) / 100 AS avg_bill,
       round(sum(mills) / 10) / 100 AS total_revenue
FROM cleaned_stays
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, insurance_type NULLS FIRST
