WITH measured AS (
    SELECT measure, x
    FROM (FROM products WHERE coalesce(list_price, 0) <= 3000000)
        UNPIVOT (x FOR measure IN (item_package_weight, list_price))
), spans AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS lowest, max(x) + if(min(x) = max(x), 0.5, 0) AS highest
    FROM measured GROUP BY measure
), bins AS (
    SELECT measure, i::INT AS bin, lowest + (i - 1) * ((highest - lowest) / 100) AS lower_edge,
        if(i = 100, highest, lowest + i * ((highest - lowest) / 100)) AS upper_edge
    FROM spans, range(1, 101) AS numbers(i)
)
SELECT measure, bin, lower_edge, upper_edge,
    count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin = 100)) AS product_count
FROM bins JOIN measured USING (measure)
GROUP BY ALL
