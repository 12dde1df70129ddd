import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marlstone.llm import suffix_array
from marlstone.llm.multikey import rank_substrings
from marlstone.llm.queries import repeated_passages
from marlstone.llm.suffix_array import remove_duplicate_substrings
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    make_corpus_from_texts,
    make_edge_case_docs,
    make_random_text,
    collect_sorted_rows,
)


def reference_substring_dedup(docs: list[tuple], length: int = 100) -> list[tuple]:
    """Deduplicate against a set of previously seen substrings and return ``(doc_id, removed, kept)`` rows."""
    seen, results = set(), {}
    for i, text in sorted(
        {doc[:2] for doc in docs}, key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                is_removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, is_removed, strict=True)
            if not is_duplicate
        )
        results[i, text] = [
            run.span() for run in re.finditer(b"\1+", is_removed)
        ], kept_bytes
    return sort_rows((i, *results[i, text]) for i, text, *_ in docs)


def collect_results(deduped_df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 9]), min_size=25, max_size=80).map(
        b"".join
    ),
    st.integers(8, 25),
)
def test_multikey_quicksort_ranks_match_builtin_sort(data, length):
    substrings = [
        data[start : start + length] for start in range(len(data) - length + 1)
    ]
    ranks = rank_substrings(
        np.frombuffer(data, np.uint8), np.arange(len(substrings)), length
    )
    assert ranks.tolist() == list(map(sorted(substrings).index, substrings))


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(100, 200_000), (100, 20), (33, 50), (8, 500)]
)
def test_deduplicates_overlapping_and_high_frequency_substrings(
    spark, monkeypatch, length, bucket_suffixes
):
    monkeypatch.setattr(suffix_array, "WINDOWS_AT_ONCE", 700)
    rng = random.Random(length)
    source_text = make_random_text(0, 300)
    common_text = make_random_text(1, 25)

    def make_fragment(seed: int) -> str:
        start = rng.randrange(len(source_text))
        return rng.choice(
            [
                source_text[start : start + rng.randint(60, 220)],
                common_text,
                make_random_text(seed, 12),
                "ab" * 70,
            ]
        )

    docs = [
        (i, "".join(make_fragment(10 * i + j) for j in range(4)), "a")
        for i in rng.sample(range(1000), 150)
    ]
    assert collect_results(
        remove_duplicate_substrings(make_corpus(spark, docs), length, bucket_suffixes)
    ) == reference_substring_dedup(docs, length)


def test_matches_respect_exact_length_threshold_and_document_boundaries(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=300))
    docs_df = make_corpus_from_texts(
        spark,
        [
            text[:150],
            text[150:],
            text[100:200],
            f"é{text[:99]}",
            f"é{text[:100]}!",
            f"ĩ{text[:99]}",
        ],
    )
    results = collect_results(remove_duplicate_substrings(docs_df))
    assert [removed_spans for _, removed_spans, _ in results] == [
        [],
        [],
        [],
        [],
        [(0, 102)],
        [(1, 101)],
    ]
    assert results[5][2] == "ĩ".encode()[:1]


def test_sample_corpus_matches_reference(spark, data_dir):
    docs = list(
        pd.read_parquet(f"{data_dir}/documents.parquet").itertuples(index=False)
    )
    expected = [
        (
            i,
            len(docs[i].text.encode()),
            sum(end - start for start, end in removed_spans),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, removed_spans, kept_bytes in reference_substring_dedup(docs)
    ]
    assert collect_sorted_rows(repeated_passages(spark, data_dir)) == expected


def test_edge_case_rows(odd):
    deduped_df = remove_duplicate_substrings(odd)
    assert collect_results(deduped_df) == reference_substring_dedup(
        make_edge_case_docs()
    )
    assert_extra_columns_preserved(deduped_df, "removed", "kept")


def test_keeps_one_occurrence_across_texts_with_same_doc_id(spark):
    docs_df = make_corpus(
        spark,
        [
            (None, make_random_text(1, 40) + "a", "a"),
            (None, make_random_text(1, 40) + "b", "a"),
        ],
    )
    assert sorted(
        len(kept_bytes)
        for _, _, kept_bytes in collect_results(remove_duplicate_substrings(docs_df))
    ) == [1, len(make_random_text(1, 40).encode()) + 1]


def test_empty_input_and_short_texts(spark, empty):
    assert remove_duplicate_substrings(empty).count() == 0
    assert collect_results(
        remove_duplicate_substrings(make_corpus_from_texts(spark, ["short", "short"]))
    ) == [(0, [], b"short"), (1, [], b"short")]
