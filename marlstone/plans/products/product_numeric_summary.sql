WITH cells AS (
    SELECT target_label, column_name, x, count(x) OVER (PARTITION BY target_label, column_name, x) AS frequency
    FROM (FROM products WHERE coalesce(list_price, 0) <= 3000000)
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (item_package_weight, list_price))
)
SELECT target_label, column_name, count(x) AS present, avg(x) AS mean_value, stddev_samp(x) AS deviation,
    min(x) AS lowest, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS highest, first(x ORDER BY frequency DESC, x) AS commonest
FROM cells
GROUP BY target_label, column_name
