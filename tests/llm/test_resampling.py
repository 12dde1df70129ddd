import hashlib
import math
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marlstone.llm import queries, resampling
from marlstone.llm.crc import crc32
from marlstone.llm.resampling import HashedNgrams, ImportanceModel, gumbel_noise
from tests import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    make_corpus_from_texts,
    make_edge_case_docs,
    make_random_text,
    collect_sorted_rows,
)

COLUMNS = ("doc.id", "n_features", "weight", "score", "rank")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_ranks(
    docs, targets, features: HashedNgrams, fraction: Fraction, seed: int
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize_words(text)
        lengths = range(features.shortest, features.longest + 1)
        ngrams = (
            " ".join(words[i : i + n])
            for n in lengths
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]

    raw_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([d[1] for d in docs], targets)
    )
    totals = [
        counts.total() + features.buckets for counts in (raw_counts, target_counts)
    ]
    scored = []
    for doc_id, text, *_ in docs:
        ratios = [
            (target_counts[b] + 1) * totals[0] / ((raw_counts[b] + 1) * totals[1])
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(ratios), weight, weight + noise, None])
    eligible = [
        row
        for row, doc in zip(scored, docs, strict=True)
        if len(tokenize_words(doc[1])) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(
        eligible[: math.floor(fraction * len(eligible))], start=1
    ):
        row[4] = rank
    return sort_rows(map(tuple, scored))


@given(st.lists(st.binary(max_size=300)))
@example([bytes(range(256)) * 999 + b"tail", b"", b"a" * 64, b"b" * 65, b"c" * 128])
def test_vectorized_crc32_matches_zlib(strings):
    checksums = crc32(
        np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)])
    )
    assert checksums.tolist() == list(map(zlib.crc32, strings))


@pytest.mark.parametrize(
    "features",
    [HashedNgrams(), HashedNgrams(1, 2, 97), HashedNgrams(3, 4, 1 << 16)],
    ids=repr,
)
def test_edge_case_ranks_match_reference(
    spark, odd, many_partitions, monkeypatch, features
):
    monkeypatch.setattr(resampling, "_BATCH_BYTES", 300)
    targets = [make_random_text(3, 41), None, "", "Ka-lo_MI 42 ÉCOLE"]
    ranked_df = ImportanceModel.fit(
        odd, make_corpus_from_texts(spark, targets), features
    ).rank(odd, Fraction(2, 3), seed=5)
    assert collect_sorted_rows(ranked_df, *COLUMNS) == reference_ranks(
        make_edge_case_docs(), targets, features, Fraction(2, 3), 5
    )


def test_importance_sample_matches_reference(spark, data_dir):
    docs = list(
        brute_force.read(data_dir, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    expected = reference_ranks(
        docs,
        brute_force.read(data_dir, "benchmark").text,
        HashedNgrams(),
        Fraction(1, 10),
        2024,
    )
    assert collect_sorted_rows(queries.importance_sample(spark, data_dir)) == expected


def test_breaks_ties_by_ascending_doc_id(spark, many_partitions):
    docs_df = make_corpus_from_texts(spark, [make_random_text(0, 20)] * 3000)
    sampled_df = (
        ImportanceModel.fit(docs_df, docs_df)
        .rank(docs_df, Fraction(1, 2))
        .where("rank is not null")
    )
    sort_keys = [
        (-score, doc_id)
        for _, score, doc_id in sorted(
            sampled_df.select("rank", "score", "doc.id").collect()
        )
    ]
    assert (
        sort_keys == sorted(sort_keys) and len(dict(sort_keys)) < len(sort_keys) == 1500
    )


def test_sample_is_biased_toward_target_distribution(spark):
    docs_df = make_corpus(
        spark,
        [
            (
                i,
                make_random_text(i, 30) + " sum of primes" * 20 * (i % 5 == 0),
                str(i % 5),
            )
            for i in range(500)
        ],
    )
    model = ImportanceModel.fit(
        docs_df, make_corpus_from_texts(spark, ["the sum of two primes " * 5000])
    )
    sources = model.resample(docs_df, Fraction(1, 10)).toPandas().source
    assert len(sources) == 50 and (sources == "0").mean() > 0.7


def test_gumbel_sampling_is_proportional_to_exp_weight(spark):
    first_noise, second_noise = (
        gumbel_noise(0, 2 * F.col("id") + offset) for offset in (0, 1)
    )
    selected_count = (
        spark.range(20_000)
        .where(first_noise + round(1000 * math.log(3)) > second_noise)
        .count()
    )
    assert selected_count / 20_000 == pytest.approx(3 / 4, abs=0.01)


def test_resampling_preserves_columns_and_duplicates(odd):
    sampled_df = ImportanceModel.fit(odd, odd).resample(
        odd.withColumn("rank", F.lit("old")), Fraction(1), fewest_words=0
    )
    assert_extra_columns_preserved(sampled_df)
    assert sorted(sampled_df.toPandas()["rank"]) == list(range(1, 47))
    assert collect_sorted_rows(sampled_df, "doc_id", "text", "source") == sort_rows(
        make_edge_case_docs()
    )


def test_empty_corpus_and_empty_target(odd, empty):
    assert (
        ImportanceModel.fit(empty, odd).resample(empty, Fraction(1, 2)).collect() == []
    )
    ranked_df = ImportanceModel.fit(odd, empty).rank(odd, Fraction(1, 100))
    assert collect_sorted_rows(ranked_df, *COLUMNS) == reference_ranks(
        make_edge_case_docs(), [], HashedNgrams(), Fraction(1, 100), 0
    )
