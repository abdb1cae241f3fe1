SELECT department_name, coalesce(sum(mills), 0) / 1000 AS revenue
FROM explored_stays
GROUP BY ALL
ORDER BY revenue DESC, department_name
