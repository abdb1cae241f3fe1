SELECT actual, predicted, count(admission_id) AS stay_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (actual, predicted)
LEFT JOIN rule_scores USING (actual, predicted)
GROUP BY ALL
