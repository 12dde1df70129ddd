import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from marlstone.llm import quality
from marlstone.llm.documents import sample_examples
from marlstone.llm.quality import Ftrl, QualityModel, fit_quality_model, ngram_features
from marlstone.llm.queries import quality_scores
from marlstone.workspace import create_literal_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_from_texts,
    make_edge_case_docs,
    make_random_text,
    collect_sorted_rows,
)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def test_ftrl_matches_published_update_rule():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=0.2, epochs=2)
    examples = [
        (ngram_features(make_random_text(i, 8).encode()), i % 2) for i in range(20)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(slot: int) -> float:
        thresholded = math.copysign(max(abs(z[slot]) - learner.l1, 0), z[slot])
        return -thresholded / (
            (learner.beta + math.sqrt(n[slot])) / learner.alpha + learner.l2
        )

    for epoch in range(2):
        for (slots, values), label in (
            examples[i] for i in np.random.default_rng(epoch).permutation(20)
        ):
            error = (
                1 / (1 + math.exp(-np.dot(list(map(compute_weight, slots)), values)))
                - label
            )
            for slot, gradient in zip(slots, error * values, strict=True):
                sigma = (
                    math.sqrt(n[slot] + gradient**2) - math.sqrt(n[slot])
                ) / learner.alpha
                z[slot] += gradient - sigma * compute_weight(slot)
                n[slot] += gradient**2
    fitted_weights = learner.fit(examples)[list(z)]
    np.testing.assert_allclose(fitted_weights, list(map(compute_weight, z)), atol=1e-12)
    assert 0 < np.count_nonzero(fitted_weights) < len(fitted_weights)


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels_pdf = pd.read_parquet(f"{data_dir}/labels.parquet")
    scores_pdf = (
        quality_scores(spark, data_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in range(1000)
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.98

    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_pdf.doc_id), "quality"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{data_dir}/documents.parquet")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert (
        quality_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        .equals(scores_pdf)
    )


def test_detects_repetition_of_unseen_words(spark):
    texts = [
        (
            make_random_text(i, 60)
            if i % 2
            else " ".join(sorted(make_random_text(i, 4).split() * 15))
        )
        for i in range(80)
    ]
    model = fit_quality_model(
        make_corpus_from_texts(spark, texts),
        make_labels_df(spark, ((i, i % 2) for i in range(80))),
    )
    assert collect_sorted_rows(
        model.keep_good(
            make_corpus_from_texts(spark, ["zig " * 30, make_random_text(99, 50)]), 0.7
        ),
        "doc_id",
    ) == [(1,)]


def test_edge_case_rows(spark, odd):
    labels_df = make_labels_df(
        spark,
        [*((i, i % 2) for i in range(40)), (3, 0), (4, None), (None, 1), (999, 1)],
    )
    model = fit_quality_model(odd, labels_df)
    scored_df = model.score(odd)
    scores = collect_sorted_rows(scored_df, "text", "score")
    assert len(scores) == len(make_edge_case_docs()) and all(
        0 < score < 1 for _, score in scores
    )
    assert len({score for text, score in scores if not (text or "").strip()}) == 1
    assert_extra_columns_preserved(scored_df, "score")
    assert_extra_columns_preserved(model.keep_good(odd, 0.5))
    assert np.array_equal(
        QualityModel.from_table(model.to_table(spark)).weights, model.weights
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_corpus_from_texts(spark, ["text"] * 900)
    labels_df = make_labels_df(spark, ((i, 1) for i in range(2000)))
    sample = collect_sorted_rows(
        sample_examples(docs_df.union(docs_df), labels_df, most=25)
    )
    assert len(sample) == 25 and sample == collect_sorted_rows(
        sample_examples(docs_df.repartition(5), labels_df, most=25)
    )


def test_empty_corpus_and_empty_labels(spark, odd, empty):
    assert (
        fit_quality_model(empty, make_labels_df(spark, [(1, 1)])).score(empty).count()
        == 0
    )
    assert collect_sorted_rows(
        fit_quality_model(odd, make_labels_df(spark, []))
        .score(odd)
        .select("score")
        .distinct()
    ) == [(pytest.approx(0.5),)]


def test_scores_match_reference_hashed_ngram_model(odd):
    weights = np.random.default_rng(0).normal(size=quality.BIAS_SLOT + 1)

    def classify_byte(byte: int) -> str:
        return (
            "space"
            if byte in b" \t\n\r\f\v"
            else "word" if byte > 127 or f"a{byte:c}".isidentifier() else "sign"
        )

    def reference_score(text: str | None) -> float:
        runs = itertools.groupby((text or "").encode().lower(), classify_byte)
        tokens = [
            None,
            *(bytes(run) for byte_class, run in runs if byte_class != "space"),
        ]
        token_hashes = [
            2**32 if token == prev_token else zlib.crc32(token)
            for prev_token, token in itertools.pairwise(tokens)
        ]
        slot_counts = Counter()
        for start in range(len(token_hashes)):
            ngram_hash = 0
            for token_hash in token_hashes[start : start + quality.MAX_NGRAM_LENGTH]:
                ngram_hash = (ngram_hash + token_hash) * 0x9E3779B97F4A7C15 % 2**64
                slot_counts[ngram_hash >> 64 - quality.SLOT_BITS] += 1
        total = slot_counts.total()
        margin = weights[-1] + sum(
            weights[slot] * math.sqrt(count / total)
            for slot, count in slot_counts.items()
        )
        return 1 / (1 + math.exp(-margin))

    for text, score in (
        QualityModel(weights).score(odd).select("text", "score").collect()
    ):
        assert score == pytest.approx(reference_score(text))
