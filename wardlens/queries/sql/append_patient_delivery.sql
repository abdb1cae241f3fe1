SELECT *
FROM (
    SELECT 'register' AS source, row_seq AS source_seq, * EXCLUDE (row_seq) FROM patients
    UNION ALL
    SELECT 'delivery', line_id, * EXCLUDE (line_id, file_name) FROM patient_records
)
QUALIFY row_number() OVER (PARTITION BY name, age, gender, city ORDER BY source = 'delivery', source_seq) = 1
