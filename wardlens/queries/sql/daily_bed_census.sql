WITH spans AS (
    SELECT department_id, admission_date AS came, admission_date + length_of_stay AS went FROM tidied_stays
), ranges AS (
    SELECT department_id, min(came) AS first_day, greatest(max(went), (SELECT max(came) FROM spans)) AS last_day
    FROM spans
    GROUP BY department_id
), days AS (
    SELECT department_id, first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM ranges
)
SELECT days.department_id, day,
       count(*) FILTER (came = day) AS admitted,
       count(*) FILTER (went = day) AS discharged,
       count(*) FILTER (went IS NULL OR went > day) AS occupied_beds,
       count(*) FILTER (went IS NULL) AS open_stays
FROM days
JOIN spans ON spans.department_id = days.department_id AND came <= day
GROUP BY ALL
