SELECT (SELECT count(*) FROM departments) AS departments_loaded,
       (SELECT count(*) FROM doctors) AS doctors_loaded,
       (SELECT count(*) FROM patients) AS patients_raw,
       (SELECT count(*) FROM kept_patients) AS patients_loaded,
       (SELECT count(*) FROM patients) - (SELECT count(*) FROM kept_patients) AS duplicates_removed,
       (SELECT count(*) FROM kept_patients WHERE age < 0) AS ages_fixed,
       (SELECT median(age::DOUBLE) FROM kept_patients WHERE age >= 0) AS median_age,
       (SELECT count(*) FROM admissions) AS admissions_loaded,
       (SELECT count(*) FROM admissions
        WHERE billing_amount IS NULL
          AND department_id IN (SELECT department_id FROM admissions WHERE billing_amount IS NOT NULL)) AS bills_filled,
       (SELECT avg(readmitted_within_30_days) FROM tidied_stays) AS readmission_rate
