SELECT table_end, (row_number() OVER (PARTITION BY table_end ORDER BY review_id))::INT AS place,
    review_id, review_text, summary, rating, log_votes
FROM (
    (SELECT 'head' AS table_end, * FROM reviews ORDER BY review_id LIMIT 10)
    UNION ALL (SELECT 'tail', * FROM reviews ORDER BY review_id DESC LIMIT 5)
)
