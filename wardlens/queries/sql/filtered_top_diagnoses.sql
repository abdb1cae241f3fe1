SELECT filter_id,
       (row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, diagnosis))::INT AS place,
       diagnosis,
       count(*) AS diagnosis_count
FROM selected_stays
WHERE diagnosis IS NOT NULL
GROUP BY filter_id, diagnosis
QUALIFY place <= 10
