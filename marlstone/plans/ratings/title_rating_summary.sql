SELECT title, count(rating) AS rating_count, avg(rating) AS mean_rating,
    row_number() OVER (ORDER BY count(rating) DESC, title) AS place_by_count,
    row_number() OVER (ORDER BY round(avg(rating), 9) DESC NULLS LAST, title) AS place_by_mean
FROM ratings JOIN titles USING (item_id)
WHERE title IS NOT NULL
GROUP BY title
