WITH cases AS (
    SELECT DISTINCT *, list_position(class_probs, list_max(class_probs)) - 1 AS predicted
    FROM model_scores
    WHERE task = 'multiclass' AND actual IS NOT NULL AND class_probs IS NOT NULL
), counts AS (
    SELECT model_name, class, count(*) FILTER (actual = class) AS support, count(*) FILTER (predicted = class) AS named,
        count(*) FILTER (actual = class AND predicted = class) AS hits
    FROM (SELECT DISTINCT model_name, unnest([actual::INT, predicted]) AS class FROM cases)
        JOIN cases USING (model_name)
    GROUP BY model_name, class
), per_class AS (
    SELECT model_name, class::VARCHAR AS entry, coalesce(hits / nullif(named, 0), 0) AS precision_rate,
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * precision_rate * recall / nullif(precision_rate + recall, 0), 0) AS f1, support
    FROM counts
)
SELECT * FROM per_class
UNION ALL
SELECT model_name, 'macro', avg(precision_rate), avg(recall), avg(f1), sum(support)::BIGINT
FROM per_class GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', weighted_avg(precision_rate, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM per_class GROUP BY model_name
