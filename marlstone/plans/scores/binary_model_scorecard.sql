WITH cases AS (
    SELECT DISTINCT * FROM model_scores WHERE task = 'binary' AND actual IS NOT NULL AND score IS NOT NULL
), ranked AS (
    SELECT *, (score > 0.5)::INT AS predicted,
        rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM cases
)
SELECT model_name, count(*) FILTER (predicted = actual) AS correct, count(*) FILTER (predicted <> actual) AS incorrect,
    correct / count(*) AS accuracy,
    coalesce(2 * sum(predicted * actual) / nullif(sum(predicted + actual), 0), 0) AS f1,
    (sum(mean_rank * actual) - sum(actual) * (sum(actual) + 1) / 2)
        / nullif(sum(actual) * sum(1 - actual), 0) AS roc_area,
    avg(-ln(greatest(if(actual = 1, score, 1 - score), 1e-15))) AS log_loss
FROM ranked
GROUP BY model_name
