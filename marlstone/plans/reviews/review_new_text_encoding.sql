WITH known AS (
    SELECT DISTINCT review_id, unnest(regexp_extract_all(lower(review_text), '[\pL\pN_]{2,}')) AS term
    FROM reviews WHERE human_tag IS NOT NULL
), vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index,
        ln(((SELECT count(human_tag) FROM reviews) + 1) / (count(*) + 1)) + 1 AS idf
    FROM known GROUP BY term
), counts AS (
    SELECT review_id, term, count(*) AS n
    FROM (SELECT review_id, unnest(regexp_extract_all(lower(summary), '[\pL\pN_]{2,}')) AS term FROM reviews)
    GROUP BY ALL
), weights AS (
    SELECT *, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
    FROM counts LEFT JOIN vocabulary USING (term)
)
SELECT review_id,
    coalesce(list(term_index ORDER BY term_index) FILTER (idf IS NOT NULL), []) AS term_indexes,
    coalesce(list(n ORDER BY term_index) FILTER (idf IS NOT NULL), []) AS occurrences,
    coalesce(list(weight ORDER BY term_index) FILTER (idf IS NOT NULL), []) AS tfidf,
    coalesce(sum(n) FILTER (idf IS NULL), 0)::BIGINT AS unknown_terms
FROM reviews LEFT JOIN weights USING (review_id)
GROUP BY review_id
