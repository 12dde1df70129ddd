WITH split AS (
    SELECT review_id, is_positive, regexp_extract_all(
        regexp_replace(lower(coalesce(review_text, 'Missing')), '<[^>]*>', '', 'g'), '[\pL\pN_]+|[^\t-\r\x{85}\pZ]'
    ) AS tokens
    FROM reviews
), counts AS (
    SELECT token, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, token) AS token_id
    FROM (SELECT unnest(tokens) AS token FROM split WHERE is_positive IS NOT NULL)
    GROUP BY token
), slots AS (
    SELECT review_id, len(tokens)::INT AS token_count, unnest(range(250)) AS place, unnest(tokens[:250]) AS token
    FROM split
)
SELECT review_id, token_count, list(if(occurrences >= 5, token_id, 0)::INT ORDER BY place) AS token_ids
FROM slots LEFT JOIN counts USING (token)
GROUP BY review_id, token_count
