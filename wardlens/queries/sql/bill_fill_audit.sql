SELECT department_id,
       count(billing_amount) AS known_bills,
       count(*) - known_bills AS missing_bills,
       median(billing_amount::DOUBLE) AS median_bill,
       coalesce(median_bill * missing_bills, 0) AS filled_revenue
FROM admissions
GROUP BY department_id
