WITH vectors AS (
    SELECT word, embedding::DOUBLE[] AS v FROM word_vectors
), targets AS (
    SELECT word AS question, 50 AS answers, v AS target FROM vectors WHERE word = 'blue'
    UNION ALL
    SELECT a.word || ':' || b.word || '::' || c.word, 4, [b.v[i] - a.v[i] + c.v[i] FOR i IN range(1, 51)]
    FROM (VALUES ('man', 'woman', 'boy'), ('short', 'tall', 'shortest')) AS asked(x, y, z)
        JOIN vectors a ON a.word = x JOIN vectors b ON b.word = y JOIN vectors c ON c.word = z
), measured AS (
    SELECT question, answers, word, list_distance(v, target) AS distance
    FROM targets, vectors
    WHERE regexp_full_match(word, '\pL+')
)
SELECT question, (row_number() OVER (PARTITION BY question ORDER BY round(distance ** 2, 9), word))::INT AS place,
    word, distance
FROM measured
QUALIFY place <= answers
