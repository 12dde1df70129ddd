WITH opinions AS (
    SELECT DISTINCT case_id, actual, model_name, class_probs FROM model_scores
    WHERE task = 'multiclass' AND actual IS NOT NULL AND class_probs IS NOT NULL
), ensembles AS (
    SELECT 'all' AS ensemble, NULL AS left_out UNION SELECT 'without:' || model_name, model_name FROM opinions
), per_class AS (
    SELECT ensemble, case_id, actual, class, round(avg(class_probs[class + 1]), 9) AS soft,
        (count(*) FILTER (list_position(class_probs, list_max(class_probs)) = class + 1))::DOUBLE AS hard
    FROM ensembles, opinions, range(10) AS classes(class)
    WHERE model_name IS DISTINCT FROM left_out
    GROUP BY ALL
), verdicts AS (
    SELECT ensemble, vote_kind, first(class ORDER BY support DESC, class) = actual AS is_right
    FROM per_class UNPIVOT (support FOR vote_kind IN (soft, hard))
    GROUP BY ensemble, vote_kind, case_id, actual
), tallies AS (
    SELECT ensemble, vote_kind, count(is_right) AS cases, count(*) FILTER (is_right) AS correct,
        correct / nullif(cases, 0) AS accuracy
    FROM ensembles CROSS JOIN (SELECT DISTINCT vote_kind FROM verdicts) LEFT JOIN verdicts USING (ensemble, vote_kind)
    GROUP BY ensemble, vote_kind
)
SELECT *, accuracy - max(accuracy) FILTER (ensemble = 'all') OVER (PARTITION BY vote_kind) AS gain,
    coalesce(accuracy = max(accuracy) OVER (), false) AS is_best
FROM tallies
