WITH kept AS (
    FROM deliveries WHERE bad_weather + is_rush_hour + km_distance + urban_address IS NOT NULL
), queries AS (
    SELECT 'table' AS origin, delivery_id AS query_id, bad_weather, is_rush_hour, km_distance, urban_address
    FROM kept WHERE late IS NULL
    UNION ALL VALUES ('inline', 1, 0, 0, 2.1, 1), ('inline', 2, 0, 1, 5, 0), ('inline', 3, 1, 1, 3.1, 1)
), nearest AS (
    SELECT origin, query_id, h.delivery_id, h.late,
        round((q.bad_weather - h.bad_weather) ** 2 + (q.is_rush_hour - h.is_rush_hour) ** 2
            + (q.km_distance - h.km_distance) ** 2 + (q.urban_address - h.urban_address) ** 2, 9) AS distance
    FROM queries q, kept h
    WHERE h.late IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY origin, query_id ORDER BY distance, h.delivery_id) <= 2
)
SELECT origin, query_id, list(delivery_id ORDER BY distance, delivery_id) AS neighbours,
    (avg(late) > 0.5)::INT AS predicted
FROM nearest
GROUP BY origin, query_id
