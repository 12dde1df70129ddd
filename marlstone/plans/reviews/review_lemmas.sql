WITH split AS (
    SELECT review_id, regexp_extract_all(
        regexp_replace(lower(review_text), '<[^>\n]*>', '', 'g'), '[^[:punct:]\t-\r\x{85}\pZ]+'
    ) AS words
    FROM reviews
), replaced AS (
    SELECT review_id, string_agg(coalesce(
        CASE pos_tag[1]
            WHEN 'J' THEN lemmas.adjective WHEN 'V' THEN lemmas.verb WHEN 'R' THEN lemmas.adverb ELSE lemmas.noun
        END, word), ' ' ORDER BY place) AS joined
    FROM (SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        LEFT JOIN lexicon USING (word)
    WHERE word NOT IN ('a', 'an', 'the', 'this', 'that', 'is', 'it', 'to', 'and')
    GROUP BY review_id
)
SELECT review_id, if(review_text IS NULL, NULL, coalesce(joined, '')) AS lemmatized
FROM reviews LEFT JOIN replaced USING (review_id)
