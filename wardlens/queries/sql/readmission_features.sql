SELECT * REPLACE (
    (dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender,
    (dense_rank() OVER (ORDER BY insurance_type) - 1)::INT AS insurance_type,
    (dense_rank() OVER (ORDER BY discharge_status) - 1)::INT AS discharge_status
)
FROM feature_rows
