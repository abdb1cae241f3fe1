WITH RECURSIVE links AS (
    SELECT DISTINCT patient_id AS one, min(patient_id) OVER (PARTITION BY name, age, gender, city) AS other FROM patients
), both_ways AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), reached (patient_id, origin) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT other, origin FROM reached JOIN both_ways ON one = patient_id WHERE origin < other
), persons AS (
    SELECT patient_id, min(origin) AS person_id FROM reached GROUP BY patient_id
)
SELECT patient_id, person_id,
       count(*) OVER person AS id_count,
       coalesce(sum(stays) OVER person, 0)::BIGINT AS person_admissions
FROM persons
LEFT JOIN (SELECT patient_id, count(*) AS stays FROM admissions GROUP BY patient_id) USING (patient_id)
WINDOW person AS (PARTITION BY person_id)
