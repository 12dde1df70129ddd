WITH cells AS (
    SELECT term_id::INT AS term_id, coalesce(weight, 0) AS x, count(*) OVER (PARTITION BY term_id, weight) AS frequency
    FROM (SELECT doc_id, term_id FROM term_docs, range(1256) AS ids(term_id) WHERE class_label IS NOT NULL)
        LEFT JOIN (SELECT doc_id, unnest(terms, recursive := true) FROM term_docs) USING (doc_id, term_id)
)
SELECT term_id, count(x) AS present, avg(x) AS mean_value, stddev_samp(x) AS deviation,
    min(x) AS lowest, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS highest, first(x ORDER BY frequency DESC, x) AS commonest
FROM cells
GROUP BY term_id
