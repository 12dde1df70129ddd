"""Detect personal data (PII) with a skip-chain conditional random field, or CRF (Sutton and McCallum 2004).

Fixed-format identifiers are always reported. The CRF adds names, numbers and secrets. Its nodes are a document's
mentions; all other tokens are outside any entity. Chain edges link adjacent words. Skip edges link each mention to the
first similar one at any distance, so a name seen after a title or in an email address is also detected where it has no
such context. Together the edges form cycles, on which ``crf.propagate_beliefs`` runs loopy belief propagation. A node's
features are its (shape, context) pair, the token itself, its suffix and form, and the previous and next words.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import evaluate_once
from marlstone.llm import crf
from marlstone.llm.documents import rebatch, sample_examples, text_or_empty
from marlstone.llm.identifiers import Span, find_identifiers
from marlstone.llm.mentions import CONTEXTS, SHAPES, find_mentions
from marlstone.llm.planting import made_up_lines
from marlstone.operators.batches import Arrays, sum_batches
from marlstone.workspace import materialize

LABELS = ("outside", "name", "number", "secret")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Rule-based labels, keyed by (shape, context).
RULES = {
    ("word", "name"): "name",
    ("mailbox", "inside"): "name",
    ("digits", "number"): "number",
    ("code", "number"): "number",
    ("identifier", "inside"): "number",
    ("code", "secret"): "secret",
    ("digits", "secret"): "secret",
    **{("access key", context): "secret" for context in CONTEXTS},
}

_SHAPE_CONTEXT_INDEX = {
    pair: slot for slot, pair in enumerate((s, c) for s in SHAPES for c in CONTEXTS)
}
_RULE_LABELS = np.array(
    [LABELS.index(RULES.get(pair, "outside")) for pair in _SHAPE_CONTEXT_INDEX]
)
_MAX_FEATURES = 1 << 16
_SYNTHETIC_LINES = 9
_PRIOR_VARIANCE = 4.0
_UNKNOWN_LABEL = -1
_BATCH_BYTES = 1 << 20


class _MentionGraph(NamedTuple):
    """CRF graph for a batch of documents: one node per mention with six features, plus chain and skip edges."""

    identifiers: list[list[Span]]
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    situations: np.ndarray
    hashes: np.ndarray
    values: np.ndarray
    edges: tuple[np.ndarray, np.ndarray]


def _build_graph(texts: Sequence[str]) -> _MentionGraph:
    identifiers = [find_identifiers(text) for text in texts]
    nodes = []
    features = []
    for row, text in enumerate(texts):
        first_node_by_key = {}
        for (
            start,
            end,
            key,
            shape,
            context,
            prev_word,
            next_word,
            form,
        ) in find_mentions(text, identifiers[row]):
            first = first_node_by_key.setdefault(key, len(nodes))
            after_space = shape == "word" and text[start - 1 : start] == " "
            nodes.append(
                (
                    row,
                    start,
                    end,
                    first,
                    shape == "word",
                    after_space,
                    _SHAPE_CONTEXT_INDEX[shape, context],
                )
            )
            features += (
                key,
                f"{shape}*{key[-3:]}",
                f"{context}~{form}",
                f"{shape}<{prev_word}",
                f"{shape}>{next_word}",
            )
    rows, starts, ends, first, is_word, after_space, shape_contexts = (
        np.array(nodes, np.int64).reshape(-1, 7).T
    )
    hashes = (
        np.fromiter(map(zlib.crc32, map(str.encode, features)), np.int64, len(features))
        .reshape(-1, 5)
        .T
    )
    chained = np.flatnonzero(
        is_word[:-1]
        & after_space[1:]
        & (starts[1:] == ends[:-1] + 1)
        & (rows[1:] == rows[:-1])
    )
    repeats = np.flatnonzero(first != np.arange(len(first)))
    # Average negative evidence over similar mentions so that repeats of a name don't outweigh its one clear mention.
    scale = 1 / np.bincount(first)[first]
    values = np.array(
        [np.where(_RULE_LABELS[shape_contexts] > 0, 1.0, scale), *[scale] * len(hashes)]
    )
    edges = np.array([chained, chained + 1]), np.array([first[repeats], repeats])
    return _MentionGraph(
        identifiers, rows, starts, ends, shape_contexts, hashes, values, edges
    )


@dataclass(frozen=True)
class PersonalDataModel:
    """CRF parameters: weights per label and feature slot, and pairwise label potentials for chain and skip edges.

    There is one slot per (shape, context) pair, one per hash in the sorted ``features``, and one for unknown features.
    """

    weights: np.ndarray
    potentials: np.ndarray
    features: np.ndarray

    @classmethod
    def prior(cls, features: Sequence[int] = ()) -> "PersonalDataModel":
        """Build the untrained model: it follows ``RULES`` and favours equal labels on similar or adjacent mentions."""
        weights = np.zeros((len(LABELS), len(_SHAPE_CONTEXT_INDEX) + len(features) + 1))
        weights[1:, : len(_SHAPE_CONTEXT_INDEX)] = -5.0
        weights[LABELS.index("name"), _SHAPE_CONTEXT_INDEX["word", "inside"]] = -2.5
        rule_slots = np.flatnonzero(_RULE_LABELS)
        weights[_RULE_LABELS[rule_slots], rule_slots] = 14.0
        mismatch_penalty = np.eye(len(LABELS)) - 1
        chain = 7.0 * mismatch_penalty
        # An entity may begin after a capitalised word, but rarely ends before one.
        chain[0] = mismatch_penalty[0]
        return cls(
            weights,
            np.array([chain, 10.0 * mismatch_penalty]),
            np.array(sorted(features), np.int64),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add the PII ``spans`` of each full text, as ``(kind, start, end)`` in code points with an exclusive end.

        Spans are sorted by kind (email, ip, card, phone, name, number, secret), then by start. They depend only on the
        text, and a null or empty text has none. Overwrites any existing ``spans`` column. Requires no shuffle.
        """
        params = docs.sparkSession.sparkContext.broadcast(
            (self.weights, self.potentials, self.features)
        )
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )

        def detect_spans(texts: pa.Array) -> pa.Array:
            model = PersonalDataModel(*params.value)
            batches = rebatch([pa.record_batch({"text": texts})], _BATCH_BYTES)
            detected = [
                spans
                for batch in batches
                for spans in model._spans(_build_graph(batch["text"].to_pylist()))
            ]
            return pa.array(detected, pa.list_(span_type))

        return docs.withColumn(
            "spans",
            F.arrow_udf(detect_spans, SPANS_TYPE)(F.make_valid_utf8(text_or_empty())),
        )

    def _slots(self, graph: _MentionGraph) -> np.ndarray:
        indices = np.searchsorted(self.features, graph.hashes)
        indices[np.append(self.features, -1)[indices] != graph.hashes] = len(
            self.features
        )
        return np.vstack([graph.situations, len(_SHAPE_CONTEXT_INDEX) + indices])

    def _scores(self, graph: _MentionGraph) -> np.ndarray:
        return (self.weights.take(self._slots(graph), axis=1) * graph.values).sum(
            axis=1
        )

    def _spans(self, graph: _MentionGraph) -> list[list[Span]]:
        labels = crf.propagate_beliefs(
            self._scores(graph), graph.edges, self.potentials, graph.rows
        )[0].argmax(axis=0)
        labels[graph.starts == graph.ends] = 0
        left, right = graph.edges[0]
        extends_span = np.zeros(len(labels), bool)
        extends_span[right] = labels[left] == labels[right]
        spans_by_doc = [list(spans) for spans in graph.identifiers]
        for label, kind in enumerate(LABELS[1:], start=1):
            for node in np.flatnonzero(labels == label):
                spans = spans_by_doc[graph.rows[node]]
                spans.append(
                    (
                        kind,
                        spans.pop()[1] if extends_span[node] else graph.starts[node],
                        graph.ends[node],
                    )
                )
        return spans_by_doc

    def _gradients(self, batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        """Yield gradients (label-conditioned minus expected feature counts) with per-feature errors and edge counts."""
        for graph, labels in _build_labelled_graphs([batch]):
            scores = self._scores(graph)
            is_allowed = (labels == _UNKNOWN_LABEL) | (
                labels == np.arange(len(LABELS))[:, None]
            )
            crf_args = graph.edges, self.potentials, graph.rows
            clamped, clamped_pairs = crf.propagate_beliefs(
                np.where(is_allowed, scores, -np.inf), *crf_args
            )
            expected, expected_pairs = crf.propagate_beliefs(scores, *crf_args)
            per_node = [*(clamped - expected), np.abs(clamped - expected).max(axis=0)]
            slots, n_slots = self._slots(graph).ravel(), self.weights.shape[1]
            sums = [
                np.bincount(slots, (graph.values * factor).ravel(), n_slots)
                for factor in per_node
            ]
            edge_counts = np.array([endpoints.shape[1] for endpoints in graph.edges])
            yield [
                np.array(sums[:-1]),
                sums[-1],
                clamped_pairs - expected_pairs,
                edge_counts[:, None, None],
            ]


def _build_labelled_graphs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_MentionGraph, np.ndarray]]:
    """Yield training graphs and their labels, prepending synthetic lines to unannotated documents."""
    for batch in rebatch(batches, _BATCH_BYTES):
        texts, annotations = batch["text"].to_pylist(), batch["spans"].to_pylist()
        line_counts = (
            _SYNTHETIC_LINES if spans is None else 0 for spans in annotations
        )
        synthetic = list(
            map(
                made_up_lines,
                (zlib.crc32(text.encode()) for text in texts),
                line_counts,
            )
        )
        graph = _build_graph(
            [lines + text for (lines, _), text in zip(synthetic, texts, strict=True)]
        )
        yield graph, _assign_labels(graph, annotations, synthetic)


def _feature_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"feature": graph.hashes.ravel()})
        for graph, _ in _build_labelled_graphs(batches)
    )


def _assign_labels(
    graph: _MentionGraph,
    annotations: Sequence[list[dict] | None],
    synthetic: Sequence[tuple],
) -> np.ndarray:
    """Label nodes from annotations or synthetic lines, falling back to the rules.

    In a document where a fallback rule matches, the remaining unlabelled nodes are marked as unknown.
    """
    limits = [
        len(lines) if spans is None else np.inf
        for spans, (lines, _) in zip(annotations, synthetic, strict=True)
    ]
    is_known = (graph.starts < np.array(limits)[graph.rows]) & (
        graph.starts < graph.ends
    )
    labels = np.where(is_known, 0, _RULE_LABELS[graph.situations])
    labels[~is_known & (labels == 0) & np.isin(graph.rows, graph.rows[labels > 0])] = (
        _UNKNOWN_LABEL
    )
    for row, (spans, (_, synthetic_spans)) in enumerate(
        zip(annotations, synthetic, strict=True)
    ):
        nodes = np.flatnonzero((graph.rows == row) & is_known)
        for kind, start, end in synthetic_spans + [
            (span["kind"], span["start"], span["end"]) for span in spans or ()
        ]:
            if kind in LABELS:
                labels[
                    nodes[(graph.starts[nodes] < end) & (graph.ends[nodes] > start)]
                ] = LABELS.index(kind)
    return labels


def _fit_weights(
    prior: PersonalDataModel, gradient_fn: Callable[..., Arrays], steps: int
) -> PersonalDataModel:
    """Run gradient ascent on the posterior from the prior, normalising each gradient by its feature's total error.

    A weight's learning rate grows while its gradient keeps the same sign and halves when the sign flips (based on
    Rprop, Riedmiller and Braun 1993).
    """
    model = prior
    rates = np.full(prior.weights.shape, 0.5)
    update = 0.0
    # Freeze the (shape, context) weights: PII is overrepresented in the examples, so they show cues but not base rates.
    rates[:, : len(_SHAPE_CONTEXT_INDEX)] = 0
    for _ in range(steps):
        if not (sums := gradient_fn(model)):
            break
        gradient, errors, pair_gradient, edge_counts = sums
        prev_update = update
        update = (gradient - (model.weights - prior.weights) / _PRIOR_VARIANCE) / (
            1 + errors
        )
        rates *= np.where(prev_update * update < 0, 0.5, 1.3)
        pair_update = (pair_gradient - (model.potentials - prior.potentials)) / (
            1 + edge_counts
        )
        # Keep equal labels on skip edges at zero cost; otherwise a name would get less likely with each occurrence.
        np.fill_diagonal(pair_update[1], 0)
        model = PersonalDataModel(
            model.weights + rates * update,
            model.potentials + pair_update,
            prior.features,
        )
    return model


def fit_personal_data_model(
    docs: DataFrame,
    annotations: DataFrame | None = None,
    max_examples: int = 2000,
    steps: int = 8,
) -> PersonalDataModel:
    """Train the CRF on up to ``max_examples`` full documents, with a Gaussian prior centred on the ``prior`` model.

    ``annotations`` holds a ``doc_id`` and all ``spans`` of that document. If it is omitted, any document can be
    sampled: the rules provide partial labels, and labelled synthetic lines from ``planting`` are prepended. Each step
    sums the likelihood gradient across partitions. Returns the prior if there are no examples.
    """
    if annotations is None:
        annotations = docs.select("doc_id", F.lit(None).cast(SPANS_TYPE).alias("spans"))
    deduplicated = annotations.groupBy("doc_id").agg(F.max("spans").alias("spans"))
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = sample_examples(docs, deduplicated, max_examples).withColumn(
        "text", F.make_valid_utf8("text")
    )
    examples = materialize(sample.repartition(n_partitions))
    counts = (
        examples.mapInArrow(_feature_hashes, "feature bigint")
        .groupBy("feature")
        .count()
        .filter("count > 1")
    )
    prior = PersonalDataModel.prior(
        [
            row[0]
            for row in counts.orderBy(F.desc("count"), "feature").take(_MAX_FEATURES)
        ]
    )
    return _fit_weights(
        prior,
        lambda model: sum_batches(examples, model._gradients, n_partitions),
        steps,
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans are merged; null text stays null."""

    def replace_spans(full_text: Column) -> Column:
        def append_span(acc: Column, span: Column) -> Column:
            gap = F.substr(full_text, acc["end"] + 1, span["start"] - acc["end"])
            segment = F.when(
                span["start"] >= acc["end"],
                F.format_string("%s[%s]", gap, span["kind"]),
            ).otherwise("")
            end = F.greatest(acc["end"], span["end"])
            return F.struct(
                F.concat(acc["text"], segment).alias("text"), end.alias("end")
            )

        sorted_spans = F.sort_array(
            F.transform(
                spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
            )
        )
        initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
        redacted = F.aggregate(sorted_spans, initial, append_span)
        return evaluate_once(
            redacted,
            lambda acc: F.concat(acc["text"], F.substr(full_text, acc["end"] + 1)),
        )

    return evaluate_once(text, replace_spans)
