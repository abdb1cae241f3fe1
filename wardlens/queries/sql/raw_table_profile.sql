WITH cells AS (
    SELECT 'departments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM departments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'doctors', * FROM (SELECT COLUMNS(*)::VARCHAR FROM doctors)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'patients', * FROM (SELECT COLUMNS(*)::VARCHAR FROM patients)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'admissions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM admissions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT c.table_name, c.column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM information_schema.columns c
LEFT JOIN cells ON cells.table_name = c.table_name AND cells.column_name = c.column_name
WHERE c.table_name IN ('departments', 'doctors', 'patients', 'admissions')
GROUP BY ALL
