SELECT * FROM (VALUES
    (1, 'overview_kpis', 1::BIGINT),
    (2, 'department_performance',
        (SELECT count(DISTINCT department_name) FROM admissions JOIN departments USING (department_id))),
    (3, 'top_doctors',
        (SELECT least(10, count(DISTINCT (doctor_name, department_name)))
         FROM doctors JOIN departments USING (department_id)
         WHERE doctor_id IN (SELECT doctor_id FROM admissions))),
    (4, 'top_diagnoses', (SELECT least(10, count(*)) FROM (SELECT DISTINCT diagnosis FROM admissions))),
    (5, 'monthly_trend', (SELECT count(DISTINCT strftime(admission_date, '%Y-%m')) FROM admissions)),
    (6, 'age_group_burden', (SELECT count(*) FROM (SELECT DISTINCT age_group FROM patient_stays))),
    (7, 'insurance_billing', (SELECT count(*) FROM (SELECT DISTINCT insurance_type FROM tidied_stays))),
    (8, 'high_risk_patients',
        (SELECT least(15, count(*)) FROM (SELECT 1 FROM patient_stays GROUP BY patient_id, name, age HAVING count(*) > 1))),
    (9, 'discharge_breakdown',
        (SELECT count(*)
         FROM (SELECT DISTINCT department_name, discharge_status FROM admissions JOIN departments USING (department_id)))),
    (10, 'doctor_workload', (SELECT count(*) FROM (SELECT DISTINCT doctor_name, years_experience FROM doctors)))
) listing (report_no, report, row_count)
