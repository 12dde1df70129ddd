SELECT model_name, count(*) AS cases, avg((score - actual) ** 2) AS mse, avg(abs(score - actual)) AS mae,
    CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual) END AS r_squared
FROM (SELECT DISTINCT * FROM model_scores WHERE task = 'regression' AND actual IS NOT NULL AND score IS NOT NULL)
GROUP BY model_name
