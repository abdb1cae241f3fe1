SELECT admission_id, patient_id, previous_admission_id, days_since_previous AS gap_days
FROM ordered_stays
WHERE days_since_previous <= 30
