WITH kept AS (
    SELECT *, if(row_number() OVER (ORDER BY delivery_id) <= 85 * count(*) OVER () // 100, 'train', 'test') AS split
    FROM deliveries
    WHERE COLUMNS(*) IS NOT NULL
), nearest AS (
    SELECT q.delivery_id, q.split, q.late::INT AS late, min({
        distance: round((q.bad_weather - h.bad_weather) ** 2 + (q.is_rush_hour - h.is_rush_hour) ** 2
            + (q.km_distance - h.km_distance) ** 2 + (q.urban_address - h.urban_address) ** 2, 9),
        id: h.delivery_id, late: h.late::INT
    }) AS best
    FROM kept q, kept h
    WHERE h.split = 'train'
    GROUP BY ALL
)
SELECT delivery_id, split, late, best.id AS neighbour_id, best.late AS predicted,
    avg((best.late = late)::INT) OVER (PARTITION BY split) AS split_accuracy
FROM nearest
