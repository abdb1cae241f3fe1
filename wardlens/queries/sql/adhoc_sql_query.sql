SELECT department_id, department_name, age_group, count(*) AS stays, any_value(longest_experience) AS longest_experience
FROM explored_stays
LEFT JOIN (
    SELECT admissions.department_id, max(years_experience) AS longest_experience
    FROM admissions JOIN doctors USING (doctor_id)
    GROUP BY ALL
) USING (department_id)
GROUP BY ALL
