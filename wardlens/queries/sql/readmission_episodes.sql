SELECT first(admission_id ORDER BY admission_date, admission_id) AS first_admission_id,
       patient_id,
       min(admission_date) AS start_date,
       max(discharge_date) AS end_date,
       count(*) AS stay_count,
       coalesce(sum(billing_amount), 0)::DOUBLE AS total_billed
FROM (
    SELECT *,
           sum(if(days_since_previous <= 30, 0, 1))
               OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id) AS episode_no
    FROM ordered_stays
)
GROUP BY patient_id, episode_no
