WITH cases AS (
    SELECT DISTINCT *, list_position(class_probs, list_max(class_probs)) - 1 AS predicted
    FROM model_scores
    WHERE task = 'multiclass' AND actual IS NOT NULL AND class_probs IS NOT NULL
)
SELECT model_name, count(*) AS cases, avg((predicted = actual)::INT) AS accuracy,
    avg(-ln(greatest(class_probs[actual::INT + 1], 1e-15))) AS log_loss
FROM cases
GROUP BY model_name
