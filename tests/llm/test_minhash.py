import hashlib
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marlstone.llm.likeness import compare_fingerprints
from marlstone.llm.minhash import MinHasher, to_hex
from marlstone.llm.queries import document_fingerprints
from marlstone.workspace import create_literal_df
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_docs,
    make_random_text,
    collect_sorted_rows,
)


def shingles(text: str | None) -> set[bytes]:
    words = (text or "").lower().encode().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def chained_hash(*parts: bytes) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> str:
    """Compute a MinHash fingerprint with 256 bins of one hex digit each."""
    hashes = (
        chained_hash(
            *(struct.pack("<q", chained_hash(word)) for word in shingle.split())
        )
        for shingle in shingles(text)
    )
    bins = {(value >> 56) + 128: value for value in sorted(hashes, reverse=True)}
    digits = []
    for bin_index in range(256):
        bin_bytes = struct.pack("<i", bin_index)
        probes = [
            chained_hash(bin_bytes, struct.pack("<i", -probe)) % 256
            for probe in range(1, 13)
        ]
        probes += sorted(
            bins,
            key=lambda candidate: chained_hash(bin_bytes, struct.pack("<i", candidate)),
        )
        fallback_bin = next(probe for probe in probes if probe in bins)
        digits.append(
            bins.get(
                bin_index,
                chained_hash(bin_bytes, struct.pack("<q", bins[fallback_bin])),
            )
            & 15
        )
    return "".join(f"{digit:x}" for digit in digits)


def test_fingerprints_match_reference_on_edge_cases(odd):
    actual = odd.select("doc_id", to_hex(MinHasher().fingerprint("text")))
    assert collect_sorted_rows(actual) == sort_rows(
        (i, reference_fingerprint(text)) for i, text, _ in make_edge_case_docs()
    )


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("words", [12, 1000])
def test_jaccard_estimates_are_unbiased_for_short_and_long_texts(spark, bits, words):
    overlaps = [words * (i % 5) // 4 for i in range(200)]
    pairs = [
        (
            make_random_text(i, words),
            f"{make_random_text(i, overlap)} {make_random_text(1000 + i, words - overlap)}",
        )
        for i, overlap in enumerate(overlaps)
    ]
    hasher = MinHasher(bits=bits)
    fingerprints = create_literal_df(spark, pairs, "a string, b string").select(
        *(hasher.fingerprint(c).alias(c) for c in "ab")
    )
    estimates = np.array(
        fingerprints.select(hasher.similarity("a", "b")).collect()
    ).ravel()
    exact = np.array(
        [
            len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
            for a, b in pairs
        ]
    )
    assert (estimates[exact == 1] == 1).all() and estimates.min() >= 0
    assert abs((estimates - exact)[exact > 0.1].mean()) < 0.015
    assert np.abs(estimates - exact).mean() < 0.04


def test_job_runs_without_python_udfs_or_shuffles(spark, tiny_dir, capsys):
    fingerprints = document_fingerprints(spark, tiny_dir)
    fingerprints.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert collect_sorted_rows(
        fingerprints.groupBy(F.length("fingerprint")).count()
    ) == [(256, 200)]


def test_handles_empty_input_and_rejects_invalid_bin_count(empty):
    assert empty.select(MinHasher().fingerprint("text")).collect() == []
    with pytest.raises(ValueError, match="powers of two"):
        MinHasher(bins=100)


def test_compares_consecutive_documents_with_wraparound(odd, empty):
    docs = sorted(
        ((i, text or "") for i, text, _ in make_edge_case_docs()),
        key=lambda doc: (doc[0] is None, doc),
    )
    next_digests = (
        hashlib.sha256(text.encode()).hexdigest() for _, text in docs[1:] + docs[:1]
    )
    rows = compare_fingerprints(odd, lambda text, next_text: next_text).collect()
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        (i, len(text), next(next_digests)) for i, text in docs
    )
    assert all(row.near_edited == row.near_next for row in rows)
    assert sorted(row.fingerprint for row in rows) == sorted(
        row.edited_fingerprint for row in rows
    )
    assert compare_fingerprints(empty, F.concat).isEmpty()
