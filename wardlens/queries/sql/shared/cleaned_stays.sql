-- mills is the filled bill in thousandths. Ratios of such whole numbers round exactly.
SELECT * REPLACE (mills / 1000 AS billing_amount)
FROM (
    SELECT *,
           coalesce((billing_amount * 1000)::BIGINT,
                    (median((billing_amount * 1000)::BIGINT) OVER (PARTITION BY department_id))::BIGINT) AS mills
    FROM tidied_stays
)
