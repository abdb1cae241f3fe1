SELECT * EXCLUDE (class) FROM rule_classes
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT, max(accuracy)
FROM rule_classes
UNION ALL
SELECT 'weighted avg',
       sum(precision_score * support) / greatest(sum(support), 1),
       sum(recall_score * support) / greatest(sum(support), 1),
       sum(f1_score * support) / greatest(sum(support), 1),
       sum(support)::BIGINT, max(accuracy)
FROM rule_classes
