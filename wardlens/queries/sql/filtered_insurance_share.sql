SELECT filter_id, insurance_type,
       count(*) AS admissions_count,
       round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY filter_id), 0) / 10 AS share_pct
FROM selected_stays
WHERE insurance_type IS NOT NULL
GROUP BY filter_id, insurance_type
ORDER BY filter_id, admissions_count DESC, insurance_type
