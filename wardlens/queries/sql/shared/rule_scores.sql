SELECT *, (score >= 0)::INT AS predicted
FROM (
    SELECT admission_id,
           CASE WHEN first_row.age >= 0 THEN first_row.age ELSE 45 END AS age_used,
           (readmitted_within_30_days IS NOT DISTINCT FROM 1)::INT AS actual,
           -3.6 + 0.022 * age_used + 0.08 * coalesce(length_of_stay, 0)
           + CASE WHEN diagnosis IN ('Heart Failure', 'Chronic Kidney Disease', 'COPD', 'Lung Cancer', 'Leukemia',
                                     'Lymphoma', 'Breast Cancer', 'Stroke', 'Dialysis') THEN 1.1 ELSE 0 END
           + CASE admission_type WHEN 'Emergency' THEN 0.7 ELSE 0 END
           + CASE discharge_status WHEN 'Left Against Advice' THEN 1.3 WHEN 'Transferred' THEN 0.5 ELSE 0 END AS score
    FROM admissions
    LEFT JOIN (SELECT DISTINCT ON (patient_id) patient_id, age FROM patients ORDER BY row_seq) first_row USING (patient_id)
)
