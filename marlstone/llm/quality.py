"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al. 2013)."""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.llm.documents import (
    pack_columns,
    sample_examples,
    text_or_empty,
    unpack_columns,
)
from marlstone.workspace import get_shuffle_partitions

SLOT_BITS = 20
MAX_NGRAM_LENGTH = 2
BIAS_SLOT = 1 << SLOT_BITS

_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_REPEAT_MARKER = 1 << 32
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Features = tuple[np.ndarray, np.ndarray]


def ngram_features(text: bytes) -> Features:
    """Return sparse ``(slots, values)``: square roots of hashed n-gram relative frequencies, plus a constant bias term.

    Tokens are words and runs of punctuation. A token equal to the previous one is replaced with a shared repeat marker,
    so that repetition is learned once rather than separately for every word.
    """
    tokens = np.fromiter(map(zlib.crc32, _TOKEN.findall(text.lower())), np.uint64)
    tokens[1:][tokens[1:] == tokens[:-1]] = _REPEAT_MARKER
    ngrams = [tokens * _ODD_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        ngrams.append((ngrams[-1][:-1] + tokens[offset:]) * _ODD_MULTIPLIER)
    hashed = (np.concatenate(ngrams) >> (64 - SLOT_BITS)).astype(np.int32)
    slots, counts = np.unique(hashed, return_counts=True)
    return np.append(slots, BIAS_SLOT), np.append(
        np.sqrt(counts / max(len(hashed), 1)), 1.0
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (FTRL) optimiser with per-coordinate learning rates and L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 5

    def fit(self, examples: Sequence[tuple[Features, float]]) -> np.ndarray:
        """Train with one update per example per epoch, and return the weight of every feature slot."""
        linear = np.zeros(BIAS_SLOT + 1)
        sum_squares = np.zeros(BIAS_SLOT + 1)
        for epoch in range(self.epochs):
            for i in np.random.default_rng(epoch).permutation(len(examples)):
                (slots, values), label = examples[i]
                old_squares = sum_squares[slots]
                weights = self._leader(linear[slots], old_squares)
                gradient = (_sigmoid(weights @ values) - label) * values
                sum_squares[slots] = new_squares = old_squares + gradient**2
                linear[slots] += (
                    gradient
                    - (np.sqrt(new_squares) - np.sqrt(old_squares))
                    / self.alpha
                    * weights
                )
        return self._leader(linear, sum_squares)

    def _leader(self, linear: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
        return (np.clip(linear, -self.l1, self.l1) - linear) / (
            (self.beta + np.sqrt(sum_squares)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash slot, so its size does not depend on the data."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each full text is high quality. Requires no shuffle.

        The score depends only on the text. A null, empty or blank text is scored by the bias term alone. Overwrites any
        existing ``score`` column.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = (ngram_features(text.as_py()) for text in texts)
            return pa.array(
                _sigmoid(
                    np.array(
                        [weights.value[slots] @ values for slots, values in features]
                    )
                )
            )

        # Mark the UDF nondeterministic so that a filter on the score is not pushed down, which would evaluate it twice.
        score_udf = F.arrow_udf(predict_proba, "double").asNondeterministic()
        return docs.withColumn("score", score_udf(text_or_empty().cast("binary")))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, preserving all input columns."""
        return unpack_columns(
            self.score(pack_columns(docs, text=F.col("text"))).filter(
                F.col("score") >= threshold
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the non-zero weights as a ``(slot, weight)`` DataFrame for storage."""
        return spark.createDataFrame(_to_sparse_table(self.weights))

    @classmethod
    def from_table(cls, table: DataFrame) -> "QualityModel":
        """Load a model from a ``(slot, weight)`` DataFrame of its non-zero weights."""
        sparse = table.toArrow()
        weights = np.zeros(BIAS_SLOT + 1, np.float32)
        weights[sparse["slot"].to_numpy()] = sparse["weight"].to_numpy()
        return cls(weights)


def _to_sparse_table(weights: np.ndarray) -> pa.Table:
    slots = np.flatnonzero(weights)
    return pa.table({"slot": slots, "weight": weights[slots].astype(np.float32)})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model of ``labels.quality`` (1 is good) on the full texts of up to ``max_examples`` labelled documents.

    Examples are sampled by id hash and featurised in parallel. Updates run sequentially in a single task that holds the
    whole sample. Null labels and labels with a null or unmatched id are dropped, and multiple labels for the same id
    are averaged. If there are no examples, every text scores 0.5.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    sample = sample_examples(docs, doc_labels, max_examples).repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id"
    )

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [
                ngram_features(text.as_py()) for text in batch["text"].cast(pa.binary())
            ]
            slots = pa.array(
                [slots.astype(np.int32) for slots, _ in features], pa.list_(pa.int32())
            )
            values = pa.array(
                [values.astype(np.float32) for _, values in features],
                pa.list_(pa.float32()),
            )
            yield batch.select(["doc_id", "label"]).append_column(
                "slots", slots
            ).append_column("values", values)

    def train(table: pa.Table) -> pa.Table:
        examples = [
            (
                (
                    table["slots"][i].values.to_numpy(),
                    table["values"][i].values.to_numpy(),
                ),
                table["label"][i].as_py(),
            )
            for i in np.argsort(table["doc_id"].to_numpy())
        ]
        return _to_sparse_table(learner.fit(examples))

    hashed = sample.mapInArrow(
        hash_texts, "doc_id bigint, label double, slots array<int>, values array<float>"
    )
    return QualityModel.from_table(
        hashed.groupBy().applyInArrow(train, "slot bigint, weight float")
    )
