SELECT score::DECIMAL(14, 3) AS threshold,
       (sum(sum(actual)) OVER (ORDER BY score DESC))::BIGINT AS true_positives,
       (sum(sum(1 - actual)) OVER (ORDER BY score DESC))::BIGINT AS false_positives,
       true_positives / nullif(sum(sum(actual)) OVER (), 0) AS tpr,
       false_positives / nullif(sum(sum(1 - actual)) OVER (), 0) AS fpr
FROM rule_scores
GROUP BY score
