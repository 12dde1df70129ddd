WITH span AS (
    SELECT if(min(log_votes) = max(log_votes), 0.5, 0) AS margin,
        min(log_votes) - margin AS lowest, max(log_votes) + margin AS highest
    FROM reviews
), bins AS (
    SELECT i::INT AS bin, lowest + (i - 1) * ((highest - lowest) / 10) AS lower_edge,
        if(i = 10, highest, lowest + i * ((highest - lowest) / 10)) AS upper_edge
    FROM span, range(1, 11) AS numbers(i)
)
SELECT bins.*, count(*) FILTER (log_votes >= lower_edge AND (log_votes < upper_edge OR bin = 10)) AS review_count
FROM bins, reviews
WHERE log_votes IS NOT NULL
GROUP BY ALL
