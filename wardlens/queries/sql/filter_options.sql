SELECT option_no::INT AS option_no, option_name,
       (SELECT min(admission_date) FROM star_stays) AS min_date,
       (SELECT max(admission_date) FROM star_stays) AS max_date
FROM (
    SELECT 0 AS option_no, 'All' AS option_name
    UNION ALL
    SELECT row_number() OVER (ORDER BY department_name), department_name FROM star_stays GROUP BY department_name
)
ORDER BY option_no
