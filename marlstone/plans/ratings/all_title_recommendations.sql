WITH rated AS (
    SELECT * FROM ratings JOIN titles USING (item_id) WHERE rating IS NOT NULL AND title IS NOT NULL
), counts AS (
    SELECT title, count(*) AS rating_count FROM rated GROUP BY title
), means AS (
    SELECT user_id, title, avg(rating) AS x FROM rated GROUP BY ALL
), pairs AS (
    SELECT seed.title AS seed_title, other.title, round(corr(seed.x, other.x), 9) + 0 AS correlation,
        count(*) AS shared_users
    FROM means seed JOIN means other USING (user_id)
    GROUP BY seed.title, other.title
    HAVING min(seed.x) < max(seed.x) AND min(other.x) < max(other.x)
)
SELECT seed_title, (row_number() OVER (PARTITION BY seed_title ORDER BY correlation DESC, title))::INT AS place,
    title, correlation, shared_users, rating_count
FROM pairs JOIN counts USING (title)
WHERE rating_count > 100
QUALIFY place <= 5
