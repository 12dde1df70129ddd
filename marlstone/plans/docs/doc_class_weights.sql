SELECT doc_id, class_label, count(*) OVER (PARTITION BY class_label) AS class_size,
    labelled / (classes * class_size) AS row_weight, [(i = class_label)::INT FOR i IN range(highest + 1)] AS one_hot
FROM term_docs, (
    SELECT count(class_label) AS labelled, count(DISTINCT class_label) AS classes, max(class_label) AS highest
    FROM term_docs
)
WHERE class_label IS NOT NULL
