WITH cells AS (
    SELECT doc_id, class_label AS class, unnest(terms, recursive := true) FROM term_docs
), classes AS (
    SELECT class_label AS class, count(*) AS size, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM term_docs WHERE class_label IS NOT NULL GROUP BY class_label
), spread AS (
    SELECT max(variance) AS largest
    FROM (
        SELECT sum(weight ** 2) / n - (sum(weight) / n) ** 2 AS variance
        FROM cells, (SELECT sum(size) AS n FROM classes) WHERE class IS NOT NULL GROUP BY term_id, n
    )
), fitted AS (
    SELECT class, term_id, coalesce(sum(weight), 0) / size AS m,
        greatest(coalesce(sum(weight ** 2), 0) / size - m ** 2, 0) + 1e-9 * largest AS v
    FROM (FROM classes, spread, range(1256) AS ids(term_id) WHERE largest > 0) LEFT JOIN cells USING (class, term_id)
    GROUP BY class, term_id, size, largest
), of_empty AS (
    SELECT class, sum(ln(2 * pi() * v) + m ** 2 / v) AS cost FROM fitted GROUP BY class
), of_terms AS (
    SELECT doc_id, f.class, sum(((weight - m) ** 2 - m ** 2) / v) AS further_cost
    FROM cells JOIN fitted f USING (term_id) GROUP BY ALL
), scores AS (
    SELECT doc_id, class, log_prior - (cost + coalesce(further_cost, 0)) / 2 AS score
    FROM (FROM term_docs, of_empty WHERE class_label IS NULL)
        JOIN classes USING (class) LEFT JOIN of_terms USING (doc_id, class)
)
SELECT doc_id, first(class ORDER BY score DESC, class) AS predicted, max(score) AS log_score FROM scores GROUP BY doc_id
