SELECT strftime(admission_date, '%Y-%m') AS month,
       count(*) AS admissions_count,
       coalesce(sum(billing_amount), 0)::DOUBLE AS billed,
       count(*) FILTER (billing_amount IS NULL) AS unbilled_count
FROM admissions
GROUP BY ALL
