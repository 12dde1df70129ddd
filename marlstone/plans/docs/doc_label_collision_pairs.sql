WITH docs AS (
    SELECT *, coalesce(list_sum([t.weight ** 2 FOR t IN terms]), 0) AS squares FROM term_docs
), cells AS (
    SELECT doc_id, class_label, squares, unnest(terms, recursive := true) FROM docs
), pairs AS (
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, a.class_label AS label_a, b.class_label AS label_b,
        round(sum(a.weight * b.weight) / sqrt(a.squares * b.squares), 9) AS cosine,
        abs(round(a.squares + b.squares - 2 * sum(a.weight * b.weight), 9)) AS squared_distance
    FROM cells a JOIN cells b ON a.term_id = b.term_id AND a.class_label <> b.class_label
    GROUP BY doc_a, doc_b, label_a, label_b, a.squares, b.squares
    HAVING cosine > 0.85 AND squared_distance < 1
)
SELECT * FROM pairs WHERE doc_a < doc_b
