import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from marlstone.llm import simhash
from marlstone.llm.components import connected_components
from marlstone.llm.queries import near_duplicates
from marlstone.workspace import create_literal_df, materialize
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    sort_rows,
    make_edge_case_docs,
    collect_sorted_rows,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_hamming_distance: int = 3) -> set[frozenset]:
    unvisited, groups = set(fingerprints), set()
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_hamming_distance
            }
            group += neighbors
            unvisited -= neighbors
        groups.add(frozenset(group))
    return groups


def expected_rows(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(i, reference_simhash(text)) for i, text, *_ in docs]
    component_ids = {}
    for group in brute_force_groups(value for _, value in fingerprints):
        ids = [i for i, value in fingerprints if value in group and i is not None]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return sort_rows((i, value, component_ids[value]) for i, value in fingerprints)


def collect_groups(components_df) -> set[frozenset]:
    return {
        frozenset(int(node) % 2**64 for node in nodes)
        for _, nodes in components_df.toPandas().groupby("leader").node
    }


@pytest.mark.parametrize(
    ("most_bits", "tile_rows"), [(1, 2048), (3, 2048), (3, 8), (5, 2048)]
)
def test_anchor_links_preserve_connected_components(
    spark, monkeypatch, most_bits, tile_rows
):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(most_bits)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(600))]
    fingerprints = {
        *centers,
        *(
            flip_random_bits(center, most_bits + i % 2)
            for i, center in enumerate(centers)
        ),
    }
    fingerprints |= {
        flip_random_bits(centers[5], rng.randint(1, 4)) for _ in range(500)
    }
    signed_fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64)
    edges_df = materialize(
        simhash.anchor_links(
            create_literal_df(spark, zip(signed_fingerprints), "fingerprint bigint"),
            most_bits,
        )
    )
    assert collect_groups(connected_components(edges_df)) == {
        g for g in brute_force_groups(fingerprints, most_bits) if len(g) > 1
    }
    assert edges_df.count() < 8 * len(fingerprints)


def test_connected_components_on_long_chain_and_star_graphs(spark):
    edges = [
        *((i, i + 1) for i in range(1500)),
        *((-1, -i) for i in range(2, 900)),
        (5000, 5000),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_groups(components_df) == {
        frozenset(range(1501)),
        frozenset(range(2**64 - 899, 2**64)),
    }


def test_sample_corpus_matches_brute_force(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").itertuples(index=False)
    expected = sort_rows(
        (i, f"{value:016x}", group) for i, value, group in expected_rows(list(docs))
    )
    assert collect_sorted_rows(near_duplicates(spark, data_dir)) == expected


def test_edge_case_rows_match_brute_force(odd):
    rows = simhash.near_duplicate_groups(odd).collect()
    assert sort_rows(
        (i, value % 2**64, group) for i, value, group in rows
    ) == expected_rows(make_edge_case_docs())


def test_deduplication_keeps_one_row_per_group(odd):
    deduped_df = simhash.remove_near_duplicates(odd)
    expected_removed = {
        (31, ""),
        (32, make_edge_case_docs()[32][1]),
        (37, make_edge_case_docs()[5][1]),
        (None, None),
    }
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        {doc[:2] for doc in make_edge_case_docs()} - expected_removed
    )
    assert_extra_columns_preserved(deduped_df)


def test_empty_input(empty):
    assert (
        simhash.near_duplicate_groups(empty).count()
        == simhash.remove_near_duplicates(empty).count()
        == 0
    )
