SELECT * EXCLUDE (row_seq), row_seq,
       count(*) OVER same_id AS row_count,
       count(DISTINCT (name, age, gender, city)) OVER same_id AS variant_count
FROM patients
WINDOW same_id AS (PARTITION BY patient_id)
QUALIFY row_seq = min(row_seq) OVER same_id
