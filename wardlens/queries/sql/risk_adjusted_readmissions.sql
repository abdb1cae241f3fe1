SELECT department_id, department_name, stay_count, observed,
       risk * sum(observed) OVER () / nullif(sum(risk) OVER (), 0) AS expected,
       observed / nullif(expected, 0) AS ratio
FROM (
    SELECT department_id, department_name,
           count(*) AS stay_count, sum(actual)::BIGINT AS observed, sum(1 / (1 + exp(-score::DOUBLE))) AS risk
    FROM rule_scores
    JOIN admissions USING (admission_id)
    JOIN departments USING (department_id)
    GROUP BY ALL
)
