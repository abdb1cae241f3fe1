-- The ROC-AUC follows from the positives' mean rank (Mann and Whitney).
WITH ranked AS (
    SELECT actual, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank FROM rule_scores
)
SELECT unnest(['Accuracy', 'Precision', 'Recall', 'F1-Score']) AS metric,
       unnest([accuracy, precision_score, recall_score, f1_score]) AS metric_value
FROM rule_classes
WHERE class = 1
UNION ALL
SELECT 'ROC-AUC', (avg(mid_rank) FILTER (actual = 1) - (sum(actual) + 1) / 2) / nullif(sum(1 - actual), 0)
FROM ranked
