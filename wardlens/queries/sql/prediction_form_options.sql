WITH menus(field, names) AS (
    VALUES ('admission_type', ['Emergency', 'Elective/Referral']),
           ('gender', ['Male', 'Female', 'Other']),
           ('insurance_type', ['Government', 'Private', 'Corporate', 'None']),
           ('discharge_status', ['Discharged', 'Transferred', 'Deceased', 'Left Against Advice'])
), offered AS (
    SELECT field, unnest(names) AS option_name, generate_subscripts(names, 1) AS place FROM menus
), known AS (
    SELECT field, option_name, row_number() OVER (PARTITION BY field ORDER BY option_name) - 1 AS model_value
    FROM (
        SELECT 'gender' AS field, gender AS option_name FROM feature_rows
        UNION SELECT 'insurance_type', insurance_type FROM feature_rows
        UNION SELECT 'discharge_status', discharge_status FROM feature_rows
    )
    UNION ALL SELECT 'department_name', department_name, min(department_id) FROM departments GROUP BY department_name
    UNION ALL VALUES ('admission_type', 'Emergency', 1), ('admission_type', 'Elective/Referral', 0)
)
SELECT field, (row_number() OVER (PARTITION BY field ORDER BY place NULLS LAST, option_name))::INT AS option_no,
       option_name, place IS NOT NULL OR field = 'department_name' AS on_form, model_value::BIGINT AS model_value
FROM offered FULL JOIN known USING (field, option_name)
ORDER BY field, option_no
