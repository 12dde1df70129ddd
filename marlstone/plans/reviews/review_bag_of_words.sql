WITH counts AS (
    SELECT review_id, human_tag IS NOT NULL AS trains, term, count(*) AS occurrences
    FROM (SELECT *, unnest(regexp_extract_all(lower(review_text), '[\pL\pN_]{2,}')) AS term FROM reviews)
    GROUP BY ALL
), amounts AS (
    SELECT 'counts' AS variant, *, occurrences AS amount FROM counts UNION ALL SELECT 'binary', *, 1 FROM counts
), kept AS (
    SELECT variant, term FROM amounts WHERE trains GROUP BY variant, term
    QUALIFY row_number() OVER (PARTITION BY variant ORDER BY sum(amount) DESC, term) <= 50
), vocabulary AS (
    SELECT *, (row_number() OVER (PARTITION BY variant ORDER BY term) - 1)::INT AS term_index FROM kept
)
SELECT variant, review_id, term, term_index, amount FROM amounts JOIN vocabulary USING (variant, term)
