import math
import random
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest

from marlstone.llm import suffix_tree
from marlstone.llm.queries import language_model_scores
from marlstone.llm.suffix_tree import fit_suffix_tree
from tests.llm.corpora import (
    sort_rows,
    make_corpus_from_texts,
    make_edge_case_docs,
    make_random_text,
    collect_sorted_rows,
)


def tokens_of(text: str | None) -> tuple:
    return ("start", *(text or "").encode().lower().split(), "end")


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(self, texts, min_count: int = 5):
        self.counts = Counter(
            tokens[i : i + n]
            for tokens in map(tokens_of, texts)
            for n in range(1, 5)
            for i in range(len(tokens) - n + 1)
        )
        self.words = {
            ngram[0]: count
            for ngram, count in self.counts.items()
            if len(ngram) == 1 and ngram != ("start",)
        }
        self.total = sum(self.words.values()) + 0.1 * (len(self.words) + 1)
        self.stated = defaultdict(dict)
        self.backoff = {}
        self.retained = {()}
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.stated[ngram[:-1]][ngram[-1]] = (count - 0.75) / self.counts[
                    ngram[:-1]
                ]
        for context in sorted(self.stated, key=len):
            explicit_probs = self.stated[context]
            lower_order_probs = {
                word: self.probability(context[1:], word) for word in explicit_probs
            }
            backoff_mass = 1 - sum(explicit_probs.values())
            self.backoff[context] = backoff_mass / (1 - sum(lower_order_probs.values()))
            divergence = sum(
                p * math.log(p / lower_order_probs[word])
                for word, p in explicit_probs.items()
            )
            divergence += backoff_mass * math.log(self.backoff[context])
            if self.counts[context] * divergence > 0.5 * len(explicit_probs) * math.log(
                self.counts[context]
            ):
                self.retained |= {context[i:] for i in range(len(context))}

    def probability(self, context: tuple, word) -> float:
        if not context:
            return (self.words.get(word, 0) + 0.1) / self.total
        return self.stated[context].get(word) or self.backoff[
            context
        ] * self.probability(context[1:], word)

    def figures(self, text: str | None) -> tuple:
        tokens = tokens_of(text)
        base_score = 0.0
        score = 0.0
        for i, word in enumerate(tokens[1:], start=1):
            context = next(
                tokens[j:i]
                for j in range(max(i - 3, 0), i + 1)
                if tokens[j:i] in self.retained
            )
            base_score += math.log10(self.probability((), word))
            score += math.log10(self.probability(context, word))
        return (
            len(tokens) - 1,
            sum(word in self.words for word in tokens),
            pytest.approx(base_score),
            pytest.approx(score),
        )


def phrases(seed: int) -> str:
    """Generate text with phrases whose last word is predictable only from the word three positions earlier."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(
            ["red of the fox", "blue of the sea", make_random_text(rng.random(), 2)]
        )
        for _ in range(20)
    )


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 50, 0])
def test_scores_match_reference_with_broadcast_or_joined_vocabulary(
    spark, broadcast_rows
):
    texts = [*map(phrases, range(80)), "red of the fox", "red of the sea"]
    tree = fit_suffix_tree(
        make_corpus_from_texts(spark, texts[:60]), broadcast_rows=broadcast_rows
    )
    reference = ReferenceSuffixTree(texts[:60])
    scores = (
        tree.score(make_corpus_from_texts(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row[1:] for row in scores] == list(map(reference.figures, texts))
    assert scores[-2].score > scores[-1].score + 1
    assert (len(tree.common) < tree.n_distinct) == (broadcast_rows <= 50) and len(
        tree.common
    ) <= broadcast_rows
    assert (b"red", b"of", b"the") in reference.retained and (
        b"of",
        b"the",
        b"fox",
    ) not in reference.retained
    for context in reference.retained:
        assert sum(
            reference.probability(context, word)
            for word in (*reference.words, "unseen")
        ) == pytest.approx(1)


def test_learns_rare_phrase_regardless_of_corpus_size(spark):
    phrase = "kilo lima mike oscar"
    texts = [*["ab " * 100_000] * 52, *[phrase] * 5]
    tree = fit_suffix_tree(make_corpus_from_texts(spark, texts))
    reference = ReferenceSuffixTree(texts)
    assert tree.n_tokens > 5_000_000 and (b"kilo",) in reference.retained
    assert collect_sorted_rows(tree.score(make_corpus_from_texts(spark, [phrase]))) == [
        (0, *reference.figures(phrase))
    ]


def test_saturated_sieves_and_multi_shuffle_bucketing_preserve_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_MOST_SIEVE_CELLS", 1)
    monkeypatch.setattr(suffix_tree, "_BUCKET_TOKENS", 100)
    monkeypatch.setattr(suffix_tree, "_MOST_FAN_OUT", 5)
    texts = list(map(phrases, range(80)))
    tree = fit_suffix_tree(make_corpus_from_texts(spark, texts[:60]), broadcast_rows=50)
    reference = ReferenceSuffixTree(texts[:60])
    scores = (
        tree.score(make_corpus_from_texts(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row[1:] for row in scores] == list(map(reference.figures, texts))


def test_sample_corpus_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    result_pdf = (
        language_model_scores(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % 10 == 0 for i in result_pdf.doc_id
    ]
    reference = ReferenceSuffixTree(result_pdf.text[~result_pdf.held_out])
    assert len(result_pdf) == 1000 and set(result_pdf.train_tokens) == {
        sum(reference.words.values())
    }
    metrics = result_pdf[["n_tokens", "n_known", "base_score", "score"]].itertuples(
        index=False, name=None
    )
    assert list(metrics) == list(map(reference.figures, result_pdf.text))
    assert (result_pdf.score > result_pdf.base_score)[result_pdf.held_out].mean() > 0.8


def test_edge_case_rows(odd):
    reference = ReferenceSuffixTree(text for _, text, _ in make_edge_case_docs())
    expected = sort_rows(
        (i, *reference.figures(text)) for i, text, _ in make_edge_case_docs()
    )
    assert collect_sorted_rows(fit_suffix_tree(odd).score(odd)) == expected


def test_empty_input_and_corpus_too_small_for_contexts(spark, odd, empty):
    tree = fit_suffix_tree(empty)
    assert tree.score(empty).count() == 0
    assert all(
        row.n_known == 0 and row.score == pytest.approx(0)
        for row in tree.score(odd).collect()
    )
    small_df = make_corpus_from_texts(spark, ["a b"])
    assert collect_sorted_rows(fit_suffix_tree(small_df).score(small_df)) == [
        (0, *ReferenceSuffixTree(["a b"]).figures("a b"))
    ]
