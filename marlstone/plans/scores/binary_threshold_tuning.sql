WITH cases AS (
    SELECT DISTINCT * FROM model_scores WHERE task = 'binary' AND actual IS NOT NULL AND score IS NOT NULL
), candidates AS (
    SELECT model_name, 'accuracy' AS metric, i * 0.01::DOUBLE AS threshold,
        count(*) FILTER ((score >= i * 0.01::DOUBLE)::INT = actual) / count(*) AS best_value,
        count(*) FILTER (score >= i * 0.01::DOUBLE) AS flagged
    FROM cases, range(100) AS steps(i)
    GROUP BY model_name, i
    UNION ALL
    SELECT model_name, 'f1', score,
        2 * sum(actual) OVER at_or_above / (count(*) OVER at_or_above + sum(actual) OVER (PARTITION BY model_name)),
        count(*) OVER at_or_above
    FROM cases
    WINDOW at_or_above AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY model_name, metric ORDER BY best_value DESC, threshold) = 1
