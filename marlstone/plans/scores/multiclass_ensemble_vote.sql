WITH opinions AS (
    SELECT DISTINCT * FROM model_scores WHERE task = 'multiclass' AND class_probs IS NOT NULL
), per_class AS (
    SELECT case_id, class::INT AS class, count(*)::INT AS models, avg(class_probs[class + 1]) AS mean,
        (count(*) FILTER (list_position(class_probs, list_max(class_probs)) = class + 1))::INT AS votes
    FROM opinions, range(10) AS classes(class)
    GROUP BY case_id, class
)
SELECT case_id, models, list(mean ORDER BY class) AS mean_probs,
    first(class ORDER BY round(mean, 9) DESC, class) AS soft_class,
    first(class ORDER BY votes DESC, class) AS hard_class, max(votes) AS hard_votes
FROM per_class
GROUP BY case_id, models
