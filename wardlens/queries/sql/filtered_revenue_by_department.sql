SELECT filter_id, department_name, coalesce(sum(mills), 0) / 1000 AS revenue
FROM selected_stays
GROUP BY ALL
ORDER BY filter_id, revenue DESC, department_name
