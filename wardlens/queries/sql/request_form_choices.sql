SELECT 'admission_type' AS field, unnest(['Emergency', 'Elective/Referral']) AS choice
UNION SELECT 'department_name', department_name FROM departments
UNION SELECT 'gender', gender FROM feature_rows
UNION SELECT 'insurance_type', insurance_type FROM feature_rows
UNION SELECT 'discharge_status', discharge_status FROM feature_rows
ORDER BY field, choice
