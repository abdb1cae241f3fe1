SELECT least(floor(10 * probability), 9)::INT AS risk_band,
       count(*) AS stay_count, avg(probability) AS expected_rate, avg(actual) AS observed_rate
FROM (SELECT actual, 1 / (1 + exp(-score::DOUBLE)) AS probability FROM rule_scores)
GROUP BY ALL
ORDER BY risk_band
