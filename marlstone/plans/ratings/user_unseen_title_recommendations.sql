WITH rated AS (
    SELECT * FROM ratings JOIN titles USING (item_id) WHERE rating IS NOT NULL AND title IS NOT NULL
), counts AS (
    SELECT title, count(*) AS rating_count FROM rated GROUP BY title
), means AS (
    SELECT user_id, title, avg(rating) AS x FROM rated GROUP BY ALL
), pairs AS (
    SELECT seed.title AS seed_title, other.title, round(corr(seed.x, other.x), 9) + 0 AS correlation
    FROM means seed JOIN means other USING (user_id)
    GROUP BY seed.title, other.title
    HAVING min(seed.x) < max(seed.x) AND min(other.x) < max(other.x)
), links AS (
    SELECT seed_title, title, correlation FROM pairs JOIN counts USING (title)
    WHERE rating_count > 100 AND correlation > 0
    QUALIFY row_number() OVER (PARTITION BY seed_title ORDER BY correlation DESC, title) <= 5
), candidates AS (
    SELECT user_id, links.title, sum(correlation * x) AS score, count(*) AS links
    FROM means JOIN links ON means.title = seed_title
    GROUP BY ALL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, title))::INT AS place,
    title, score, links
FROM candidates ANTI JOIN means USING (user_id, title)
QUALIFY place <= 5
