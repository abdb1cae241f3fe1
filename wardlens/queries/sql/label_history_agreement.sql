SELECT department_id,
       count(*) FILTER (marked AND returned) AS both_count,
       count(*) FILTER (marked AND NOT returned) AS label_only,
       count(*) FILTER (NOT marked AND returned) AS history_only,
       count(*) FILTER (NOT marked AND NOT returned) AS neither_count,
       100 * avg((marked = returned)::INT) AS agreement_pct
FROM (
    SELECT department_id, (readmitted_within_30_days = 1) IS TRUE AS marked, (days_to_next <= 30) IS TRUE AS returned
    FROM ordered_stays
)
GROUP BY department_id
