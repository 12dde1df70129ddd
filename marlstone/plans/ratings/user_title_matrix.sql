WITH rated AS (
    SELECT * FROM ratings JOIN titles USING (item_id) WHERE rating IS NOT NULL AND title IS NOT NULL
)
SELECT user_id, list(title ORDER BY title) AS rated_titles, list(mean ORDER BY title) AS mean_ratings
FROM (SELECT user_id, title, avg(rating) AS mean FROM rated GROUP BY ALL)
GROUP BY user_id
