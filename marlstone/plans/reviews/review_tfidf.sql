WITH counts AS (
    SELECT review_id, human_tag IS NOT NULL AS trains, term, count(*) AS occurrences
    FROM (SELECT *, unnest(regexp_extract_all(lower(review_text), '[\pL\pN_]{2,}')) AS term FROM reviews)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index,
        ln(((SELECT count(human_tag) FROM reviews) + 1) / (count(*) + 1)) + 1 AS idf
    FROM counts WHERE trains GROUP BY term
)
SELECT review_id, term, term_index, occurrences, idf,
    occurrences / sqrt(sum(occurrences ** 2) OVER review) AS tf,
    occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER review) AS tfidf
FROM counts JOIN vocabulary USING (term)
WINDOW review AS (PARTITION BY review_id)
