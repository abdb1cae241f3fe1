SELECT admission_id,
       if(age IS NULL, NULL, least(greatest(age, 0), 95)) AS age,
       if(length_of_stay < 1, 1, length_of_stay) AS length_of_stay,
       100 * round_even((billing_amount * 100)::BIGINT / 10000, 0) AS billing_amount
FROM admissions
LEFT JOIN (SELECT DISTINCT ON (patient_id) patient_id, age FROM patients ORDER BY row_seq) USING (patient_id)
