SELECT * FROM patients
QUALIFY row_number() OVER (PARTITION BY name, age, gender, city ORDER BY row_seq) = 1
