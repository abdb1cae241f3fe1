SELECT strftime(admission_date, '%Y-%m') AS month,
       count(*) FILTER (state = 'before') AS admissions_before,
       count(*) FILTER (state = 'after') AS admissions_after,
       coalesce(sum(billing_amount) FILTER (state = 'before'), 0)::DOUBLE AS billed_before,
       coalesce(sum(billing_amount) FILTER (state = 'after'), 0)::DOUBLE AS billed_after
FROM (
    SELECT 'before' AS state, admission_id, admission_date, billing_amount FROM admissions
    UNION ALL
    SELECT 'after', admission_id, admission_date, billing_amount FROM corrected_stays
)
GROUP BY 1
HAVING bool_or(admission_id IN (SELECT admission_id FROM admission_updates))
