WITH cases AS (
    SELECT DISTINCT *, list_position(class_probs, list_max(class_probs)) - 1 AS predicted
    FROM model_scores
    WHERE task = 'multiclass' AND actual IS NOT NULL AND class_probs IS NOT NULL
), classes AS (
    SELECT DISTINCT model_name, unnest([actual::INT, predicted]) AS class FROM cases
), cells AS (
    SELECT model_name, a.class AS actual_class, p.class AS predicted_class,
        count(*) FILTER (actual = a.class AND predicted = p.class) AS cases,
        count(*) FILTER (actual = a.class) AS support
    FROM classes a JOIN classes p USING (model_name) JOIN cases USING (model_name)
    GROUP BY model_name, a.class, p.class
)
SELECT * EXCLUDE (support), cases / nullif(support, 0) AS share_of_actual FROM cells
