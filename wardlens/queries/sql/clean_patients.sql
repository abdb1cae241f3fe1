SELECT * FROM cleaned_patients
