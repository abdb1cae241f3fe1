SELECT admission_id, patient_id, next_admission_id,
       discharge_date + 30 AS window_end,
       days_to_next AS gap_days,
       if(days_to_next <= 30, 1, 0) AS history_flag
FROM ordered_stays
