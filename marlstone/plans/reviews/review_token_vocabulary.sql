WITH split AS (
    SELECT review_id, is_positive, regexp_extract_all(
        regexp_replace(lower(coalesce(review_text, 'Missing')), '<[^>]*>', '', 'g'), '[\pL\pN_]+|[^\t-\r\x{85}\pZ]'
    ) AS tokens
    FROM reviews
), counts AS (
    SELECT token, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, token) AS token_id
    FROM (SELECT unnest(tokens) AS token FROM split WHERE is_positive IS NOT NULL)
    GROUP BY token
)
SELECT token_id, token, occurrences, coalesce(embedding, repeat([0::FLOAT], 50)) AS embedding
FROM counts LEFT JOIN word_vectors ON word = token
WHERE occurrences >= 5
UNION ALL
SELECT 0, '<unk>', coalesce(sum(occurrences), 0)::BIGINT, repeat([0::FLOAT], 50) FROM counts WHERE occurrences < 5
