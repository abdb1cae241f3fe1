WITH boxed AS (
    SELECT filter_id, department_name, length_of_stay AS days,
           quantile_cont(length_of_stay, [0.25, 0.5, 0.75]) OVER (PARTITION BY filter_id, department_name) AS q
    FROM selected_stays
    WHERE length_of_stay IS NOT NULL
), fenced AS (
    SELECT *, days BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside FROM boxed
)
SELECT filter_id, department_name, count(*) AS stay_count, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(days) FILTER (inside) AS whisker_low, max(days) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count, max(days) AS max_stay
FROM fenced
GROUP BY ALL
