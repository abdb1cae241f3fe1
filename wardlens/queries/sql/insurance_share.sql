SELECT insurance_type,
       count(*) AS admissions_count,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS share_pct
FROM explored_stays
WHERE insurance_type IS NOT NULL
GROUP BY insurance_type
ORDER BY admissions_count DESC, insurance_type
