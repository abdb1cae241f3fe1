SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
       count(*) AS row_count
FROM (
    SELECT unnest(['gender', 'insurance_type', 'discharge_status']) AS feature,
           unnest([gender, insurance_type, discharge_status]) AS category
    FROM feature_rows
)
GROUP BY feature, category
