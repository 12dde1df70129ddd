WITH kept AS (
    FROM products WHERE coalesce(list_price, 0) <= 3000000
), measured AS (
    SELECT 'raw_price' AS measure, 10 AS bins, list_price AS x FROM products
    UNION ALL SELECT 'price', 10, list_price FROM kept
    UNION ALL SELECT 'weight', 5, item_package_weight FROM kept
), spans AS (
    SELECT measure, min(x) AS lowest, max(x) AS highest, if(min(x) = max(x), 1, bins) AS n
    FROM measured WHERE x IS NOT NULL GROUP BY measure, bins
), edges AS (
    SELECT measure, i::INT AS bin,
        if(i = 1, lowest - 0.001 * (highest - lowest), lowest + (i - 1) * ((highest - lowest) / n)) AS lower_edge,
        if(i = n, highest, lowest + i * ((highest - lowest) / n)) AS upper_edge
    FROM spans JOIN range(1, 11) AS numbers(i) ON i <= n
)
SELECT measure, bin, lower_edge, upper_edge,
    count(*) FILTER ((x > lower_edge OR lower_edge = upper_edge) AND x <= upper_edge) AS product_count
FROM edges JOIN measured USING (measure)
GROUP BY ALL
