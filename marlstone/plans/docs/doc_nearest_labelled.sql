WITH docs AS (
    SELECT *, coalesce(list_sum([t.weight ** 2 FOR t IN terms]), 0) AS squares FROM term_docs
), cells AS (
    SELECT doc_id, class_label, squares, unnest(terms, recursive := true) FROM docs
), products AS (
    SELECT q.doc_id AS query_id, k.doc_id AS known_id, sum(q.weight * k.weight) AS product
    FROM cells q JOIN cells k USING (term_id)
    WHERE q.class_label IS NULL AND k.class_label IS NOT NULL
    GROUP BY ALL
), nearest AS (
    SELECT q.doc_id, k.doc_id AS neighbour, k.class_label,
        abs(round(q.squares + k.squares - 2 * coalesce(product, 0), 9)) AS distance
    FROM docs q JOIN docs k ON q.class_label IS NULL AND k.class_label IS NOT NULL
        LEFT JOIN products ON query_id = q.doc_id AND known_id = k.doc_id
    QUALIFY row_number() OVER (PARTITION BY q.doc_id ORDER BY distance, k.doc_id) <= 9
)
SELECT doc_id, list(neighbour ORDER BY distance, neighbour) AS neighbours,
    list(distance ORDER BY distance) AS squared_distances,
    first(class_label ORDER BY votes DESC, class_label) AS predicted
FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, class_label) AS votes FROM nearest)
GROUP BY doc_id
