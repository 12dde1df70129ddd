WITH rated AS (
    SELECT * FROM ratings JOIN titles USING (item_id) WHERE rating IS NOT NULL AND title IS NOT NULL
), measured AS (
    SELECT 'rating_count' AS measure, count(*)::DOUBLE AS x FROM rated GROUP BY title
    UNION ALL SELECT 'mean_rating', sum(rating) / count(*) FROM rated GROUP BY title
), spans AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS lowest, max(x) + if(min(x) = max(x), 0.5, 0) AS highest
    FROM measured GROUP BY measure
), bins AS (
    SELECT measure, i::INT AS bin, lowest + (i - 1) * ((highest - lowest) / 70) AS lower_edge,
        if(i = 70, highest, lowest + i * ((highest - lowest) / 70)) AS upper_edge
    FROM spans, range(1, 71) AS numbers(i)
)
SELECT measure, bin, lower_edge, upper_edge,
    count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin = 70)) AS title_count
FROM bins JOIN measured USING (measure)
GROUP BY ALL
