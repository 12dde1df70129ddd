WITH words AS (
    SELECT column_name, unnest(regexp_extract_all(lower(description), '[\pL\pN_]+')) AS word
    FROM faults UNPIVOT (description FOR column_name IN (fault_code_description, cause_code_description))
)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, word))::INT AS place,
    word, count(*) AS occurrences
FROM words
WHERE length(word) >= 2 AND NOT regexp_full_match(word, '\pN+') AND word NOT IN (SELECT word FROM lexicon WHERE is_stop)
GROUP BY column_name, word
QUALIFY place <= 900
