WITH merged AS (
    SELECT item_id, rating, false AS is_new FROM ratings WHERE rating IS NOT NULL
    UNION ALL
    SELECT split_part(line_text, chr(9), 2)::BIGINT, split_part(line_text, chr(9), 3)::DOUBLE, true
    FROM landed_lines
    WHERE file_kind = 'ratings' AND regexp_full_match(line_text, '\d{1,18}\t\d{1,18}\t\d(\.\d+)?\t\d{0,18}')
)
SELECT item_id, count(*) AS rating_count, avg(rating) AS mean_rating, count(*) FILTER (is_new) AS added,
    CASE added WHEN 0 THEN 'unchanged' WHEN rating_count THEN 'inserted' ELSE 'updated' END AS outcome
FROM merged
GROUP BY item_id
