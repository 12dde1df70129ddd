WITH cases AS (
    SELECT DISTINCT * FROM model_scores WHERE task = 'binary' AND actual IS NOT NULL AND score IS NOT NULL
)
SELECT DISTINCT model_name, score AS threshold,
    (sum(actual) OVER at_or_above)::BIGINT AS true_positives,
    (sum(1 - actual) OVER at_or_above)::BIGINT AS false_positives,
    true_positives / nullif(sum(actual) OVER of_model, 0) AS recall,
    false_positives / nullif(sum(1 - actual) OVER of_model, 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision_rate
FROM cases
WINDOW of_model AS (PARTITION BY model_name), at_or_above AS (PARTITION BY model_name ORDER BY score DESC)
