import hashlib
import itertools

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marlstone.llm import queries
from marlstone.llm.manifest import (
    FIELDS,
    MerkleLayout,
    Manifest,
    compute_root_from_proof,
)
from marlstone.llm.postorder import TreeShape, iter_postorder
from marlstone.operators import joins
from tests import brute_force
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_docs,
    collect_sorted_rows,
    with_conflicting_columns,
)

BASE_COLUMNS = ("doc_id", "source", "text")


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            [sha256_hex(*children) for children in itertools.batched(levels[-1], arity)]
        )
    return levels


def postorder(
    levels: list[list[str]], arity: int, level: int, index: int = 0
) -> list[tuple[int, int]]:
    children = (
        range(index * arity, min((index + 1) * arity, len(levels[level - 1])))
        if level
        else ()
    )
    return [
        *(
            node
            for child in children
            for node in postorder(levels, arity, level - 1, child)
        ),
        (level, index),
    ]


def reference_manifest(rows: list[tuple], arity: int) -> list[tuple]:
    """Return each row with its leaf hash, subroot, root and per-level Merkle proof. Rows must start with ID and source."""

    def build_proof(levels: list[list[str]], leaf_index: int) -> list[tuple[str, str]]:
        path = (
            (level, leaf_index // arity**n, leaf_index // arity ** (n + 1) * arity)
            for n, level in enumerate(levels[:-1])
        )
        return [
            ("".join(level[start:index]), "".join(level[index + 1 : start + arity]))
            for level, index, start in path
        ]

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in itertools.groupby(
            sorted(rows, key=sort_key), lambda row: row[1]
        )
    ]
    trees = [build_merkle_levels(list(map(leaf_of, group)), arity) for group in groups]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees], arity)
    return [
        (
            row,
            tree[0][i],
            tree[-1][0],
            top_tree[-1][0],
            build_proof(tree, i) + build_proof(top_tree, tree_index),
        )
        for tree_index, (group, tree) in enumerate(zip(groups, trees, strict=True))
        for i, row in enumerate(group)
    ]


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_iterator_and_closed_form_positions_match_recursive_postorder(arity):
    for size in [*range(1, 40), 255, 256, 257, 273]:
        levels, shape = build_merkle_levels(
            [sha256_hex(str(i)) for i in range(size)], arity
        ), TreeShape(size, arity)
        nodes = postorder(levels, arity, shape.height)
        assert [shape.position(*node) for node in nodes] == list(
            range(sum(map(len, levels)))
        )
        actual = iter_postorder(levels[0], arity, shape.height)
        assert [digest for *_, digest in actual] == [
            levels[level][index] for level, index in nodes
        ]


@pytest.mark.parametrize(
    ("layout", "broadcast_bytes"),
    [(MerkleLayout(), joins.BROADCAST_BYTES), (MerkleLayout(3, 2), 0)],
)
def test_logs_and_proofs_match_reference_on_edge_cases(
    spark, tmp_path, monkeypatch, layout, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # The last two sources sort differently in UTF-16 than in UTF-8.
    sizes = {
        "hot": 257,
        "full": 81,
        "block": 9,
        "over": 10,
        **{f"s{i}": 1 for i in range(9)},
        "\uffff": 2,
        "😀": 3,
    }
    docs = make_edge_case_docs() + [
        (i // 2, str(i // 3), source)
        for source, size in sizes.items()
        for i in range(size)
    ]
    corpus = with_conflicting_columns(make_corpus(spark, docs)).withColumns(
        {name: F.lit(0) for name in ("leaf", "tree", "index")}
    )
    Manifest.write(corpus, str(tmp_path), BASE_COLUMNS, layout)
    manifest = Manifest.open(spark, str(tmp_path))
    expected = reference_manifest(
        [(doc_id, source, text) for doc_id, text, source in docs], layout.arity
    )
    proof_rows = (
        manifest.prove(manifest.leaves)
        .select("doc_id", "leaf", "subroot", compute_root_from_proof("leaf"), "proof")
        .collect()
    )
    actual = [(*row[:-1], list(map(tuple, row.proof))) for row in proof_rows]
    assert (
        sort_rows(actual) == sort_rows((row[0], *rest) for row, *rest in expected)
        and manifest.root == expected[0][3]
    )

    levels = build_merkle_levels(
        [leaf for row, leaf, *_ in expected if row[1] == "hot"], layout.arity
    )
    segments = manifest.log.filter(
        F.col("tree") == manifest.leaves.filter("source = 'hot'").first().tree
    )
    log = b"".join(
        digests
        for _, digests in sorted(segments.select("position", "digests").collect())
    )
    assert log.hex() == "".join(
        levels[level][i]
        for level, i in postorder(levels, layout.arity, len(levels) - 1)
    )


def test_audit_detects_changed_missing_and_new_rows(spark, tmp_path):
    unchanged_rows = [(i, f"text {i}", "ab"[i % 2]) for i in range(40)] + [
        (None, None, None),
        (7, "twin", "a"),
    ]
    original_rows = [(50, "", "a"), (51, "x", "a"), (52, "x", "a"), (7, "y", "a")]
    updated_rows = [(50, None, "a"), (51, "x", "b")]
    manifest = Manifest.write(
        make_corpus(spark, unchanged_rows + original_rows), str(tmp_path), BASE_COLUMNS
    )
    docs = make_corpus(spark, [*unchanged_rows, *updated_rows, (60, "new", "a")])
    audit = manifest.audit(docs).collect()
    failed = sorted(
        (row.doc_id, row.folded_root is None) for row in audit if not row.verified
    )
    assert len(audit) == 46 and failed == [
        (7, False),
        (50, False),
        (51, False),
        (52, True),
    ]
    assert collect_sorted_rows(manifest.unrecorded(docs), "doc_id") == [
        (50,),
        (51,),
        (60,),
    ]
    single_proof = manifest.prove(manifest.leaves.filter("doc_id = 3"))
    assert single_proof.select(compute_root_from_proof("leaf")).collect() == [
        (manifest.root,)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        Manifest.write(docs, str(tmp_path), BASE_COLUMNS)


@pytest.mark.parametrize("docs", [[], [(1, "é", None)]], ids=["no row", "one row"])
def test_handles_empty_and_single_row_datasets(spark, tmp_path, docs):
    manifest = Manifest.write(make_corpus(spark, docs), str(tmp_path), BASE_COLUMNS)
    root = sha256_hex("1:1-2:é")
    assert manifest.root == (root if docs else None)
    report = queries.audit_report(manifest, make_corpus(spark, docs))
    assert collect_sorted_rows(report) == [
        (1, root, root, root, sha256_hex(), root, True)
    ] * len(docs)


def test_jobs_write_and_verify_manifest_for_all_documents(spark, tiny_dir, tmp_path):
    rows = list(
        brute_force.read(tiny_dir, "documents")[list(FIELDS)].itertuples(index=False)
    )
    actual = queries.dataset_manifest(spark, tiny_dir, str(tmp_path))
    expected = sort_rows(
        (row[0], *digests) for row, *digests, _ in reference_manifest(rows, 16)
    )
    assert collect_sorted_rows(actual, "doc_id", "leaf", "subroot", "root") == expected
    assert collect_sorted_rows(
        queries.manifest_audit(spark, tiny_dir, str(tmp_path)), "verified"
    ) == [(True,)] * len(rows)
