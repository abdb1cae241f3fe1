SELECT * REPLACE (coalesce(blood_group, 'Unknown') AS blood_group, coalesce(phone, 'Unknown') AS phone)
FROM kept_patients
