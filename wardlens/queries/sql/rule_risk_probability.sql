SELECT admission_id, age_used, 1 / (1 + exp(least(-score::DOUBLE, 700))) AS risk_probability
FROM rule_scores
