SELECT class, class_name,
       coalesce(hits / nullif(claimed, 0), 0) AS precision_score,
       coalesce(hits / nullif(support, 0), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
       support,
       coalesce(sum(hits) OVER () / nullif(sum(support) OVER (), 0), 0) AS accuracy
FROM (
    SELECT class, class_name,
           (SELECT count(*) FROM rule_scores WHERE actual = class AND predicted = class) AS hits,
           (SELECT count(*) FROM rule_scores WHERE predicted = class) AS claimed,
           (SELECT count(*) FROM rule_scores WHERE actual = class) AS support
    FROM (VALUES (0, 'Not Readmitted'), (1, 'Readmitted')) classes (class, class_name)
)
