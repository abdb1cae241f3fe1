WITH calendar AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS day
    FROM (SELECT min(admission_date) AS first_day, max(admission_date) AS last_day FROM admissions)
)
SELECT calendar_month, admissions,
       admissions / days AS admissions_per_day,
       admissions / days / (sum(admissions) OVER () / sum(days) OVER ()) AS seasonal_index
FROM (
    SELECT month(day)::INT AS calendar_month, count(admission_id) AS admissions, count(DISTINCT day) AS days
    FROM calendar LEFT JOIN admissions ON admission_date = day
    GROUP BY ALL
)
ORDER BY calendar_month
