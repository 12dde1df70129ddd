WITH split AS (
    SELECT review_id, is_positive, regexp_extract_all(
        regexp_replace(lower(coalesce(review_text, 'Missing')), '<[^>]*>', '', 'g'), '[\pL\pN_]+|[^\t-\r\x{85}\pZ]'
    ) AS tokens
    FROM reviews
), known AS (
    SELECT review_id, list(embedding::DOUBLE[]) AS vectors
    FROM (SELECT review_id, unnest(tokens[:250]) AS word FROM split) JOIN word_vectors USING (word)
    GROUP BY review_id
)
SELECT review_id, len(tokens[:250])::INT AS used_tokens, coalesce(len(vectors), 0)::INT AS known_tokens,
    [coalesce(list_sum([v[i] FOR v IN vectors]) / len(tokens[:250]), 0) FOR i IN range(1, 51)] AS pooled
FROM split LEFT JOIN known USING (review_id)
