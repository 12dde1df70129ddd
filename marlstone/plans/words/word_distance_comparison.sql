WITH triples AS (
    SELECT word, 'red' AS first_choice, 'blue' AS second_choice FROM word_vectors
    UNION ALL VALUES ('orb', 'ball', 'hockey'), ('picked', 'lifted', 'play')
)
SELECT triples.*,
    list_distance(w.embedding::DOUBLE[], a.embedding::DOUBLE[]) AS first_distance,
    list_distance(w.embedding::DOUBLE[], b.embedding::DOUBLE[]) AS second_distance,
    if(first_distance < second_distance, first_choice, second_choice) AS closer
FROM triples
    JOIN word_vectors w ON w.word = triples.word
    JOIN word_vectors a ON a.word = first_choice
    JOIN word_vectors b ON b.word = second_choice
