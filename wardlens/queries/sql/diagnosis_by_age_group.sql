SELECT age_group, diagnosis,
       count(*) AS admissions_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY age_group) AS share_pct
FROM patient_stays
GROUP BY age_group, diagnosis
