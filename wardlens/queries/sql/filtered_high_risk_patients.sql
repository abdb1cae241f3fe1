WITH top_ids AS (
    SELECT filter_id, patient_id,
           count(*) AS total_admissions,
           count(*) FILTER (readmitted_within_30_days = 1) AS readmissions,
           round_even(sum(mills) / (1000 * count(mills)), 0) AS avg_bill
    FROM selected_stays
    GROUP BY filter_id, patient_id
    HAVING count(*) > 1
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY readmissions DESC, patient_id) <= 15
)
SELECT filter_id, row_seq, patient_id, name, age, total_admissions, readmissions, avg_bill
FROM top_ids
JOIN cleaned_patients USING (patient_id)
