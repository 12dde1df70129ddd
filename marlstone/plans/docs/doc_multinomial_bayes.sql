WITH cells AS (
    SELECT doc_id, class_label AS class, unnest(terms, recursive := true) FROM term_docs
), classes AS (
    SELECT class_label AS class, count(*) AS size, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM term_docs WHERE class_label IS NOT NULL GROUP BY class_label
), likelihoods AS (
    SELECT class, term_id, coalesce(sum(weight), 0) + 0.1 AS mass,
        ln(mass / sum(coalesce(sum(weight), 0) + 0.1) OVER (PARTITION BY class)) AS log_likelihood
    FROM (FROM classes, range(1256) AS ids(term_id)) LEFT JOIN cells USING (class, term_id)
    GROUP BY class, term_id
), evidence AS (
    SELECT doc_id, l.class, sum(weight * log_likelihood) AS total
    FROM cells JOIN likelihoods l USING (term_id) GROUP BY ALL
), scores AS (
    SELECT doc_id, class::INT AS class, log_prior + coalesce(total, 0) AS score,
        coalesce(exp(score - max(score) OVER (PARTITION BY doc_id)), 0) AS odds
    FROM (FROM term_docs, range(10) AS ids(class) WHERE class_label IS NULL AND EXISTS (FROM classes))
        LEFT JOIN classes USING (class) LEFT JOIN evidence USING (doc_id, class)
)
SELECT doc_id, list(probability ORDER BY class) AS probabilities,
    first(class ORDER BY round(score, 9) DESC NULLS LAST, class) AS predicted
FROM (SELECT *, odds / sum(odds) OVER (PARTITION BY doc_id) AS probability FROM scores)
GROUP BY doc_id
