"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby 1996).

The root holds the smoothed unigram distribution. Deeper nodes are variable-length contexts. A node stores explicit
probabilities for its frequent next words and backs off to its suffix for all others. It is retained if its
distribution diverges enough from that of its suffix, or if a longer context does. Each token is scored using its
longest retained context.

An n-gram is frequent once it reaches a fixed count, so every level is a table that grows with the corpus. The most
common entries are broadcast, and the rest are scored with a join. Words and n-grams are keyed by a 64-bit hash.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.llm.documents import rebatch, text_or_empty
from marlstone.operators.joins import join_by_key
from marlstone.workspace import store

# Words are lowercased, so they cannot collide with these markers. START is only a context; END is also a token.
START, END = "START", "END"
PSEUDO_COUNT = 0.1
DISCOUNT = 0.75

_ABSENT = -1
_BATCH_BYTES = 16 << 20
# N-gram processing allocates many per-token arrays, so it uses smaller batches.
_SEQUENCE_BATCH_BYTES = 4 << 20
_BUCKET_TOKENS = 500_000
_MOST_FAN_OUT = 1024
_MOST_SIEVE_CELLS = 1 << 22
_PACKED = ["context", "suffix", "count"]
_PACKED_SCHEMA = (
    "context array<bigint>, suffix array<bigint>, count array<bigint>, bucket bigint"
)
# Logarithms are summed in fixed point so that the result does not depend on summation order.
_FIXED_POINT_SCALE = 2.0**32


@dataclass(frozen=True)
class _Sieve:
    """A Bloom filter. It has no false negatives, and its few false positives only cost extra work."""

    cells: np.ndarray

    _SHIFTS = (46, 52, 58)

    @classmethod
    def of(cls, table: DataFrame, n_keys: int) -> "_Sieve":
        cells = np.zeros(
            min(1 << (n_keys // 4).bit_length(), _MOST_SIEVE_CELLS), np.int64
        )
        bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in cls._SHIFTS
            )
        )
        cell_masks = (
            table.groupBy(F.col("key").bitwiseAND(len(cells) - 1))
            .agg(F.bit_or(bits))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bits = functools.reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in self._SHIFTS)
        )
        return self.cells[keys & (len(self.cells) - 1)] & bits == bits


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    Each row maps a word or n-gram ``key`` to its score contribution per occurrence: ``log_count``, which is positive
    for a token and 0 otherwise, and ``lift`` over the root. ``common`` holds the broadcast rows and ``rare`` the rest,
    whose keys are in the Bloom filter ``sieve``. Contexts have at most ``depth`` words.
    """

    n_tokens: int
    n_distinct: int
    depth: int
    common: pa.Table
    rare: DataFrame
    sieve: _Sieve

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the log10 probability of the full text and its end marker; ``base_score`` uses only the root. All
        unseen words share one pseudo-count. A null or empty text is scored as just the end marker. Rows with null or
        duplicate ids are scored independently. Other columns are ignored. Empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.common, self.sieve.cells, self.depth)
        )

        def score_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            common, cells, depth = broadcast_model.value
            model_args = (
                pd.Index(common["key"].to_numpy()),
                common,
                _Sieve(cells),
                depth,
            )
            return (
                _score_common(batch, *model_args)
                for batch in rebatch(batches, _SEQUENCE_BATCH_BYTES)
            )

        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_count bigint, lift bigint, others array<bigint>"
        common_scores = store(
            texts.mapInArrow(score_common, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        sums = {
            "n_known": F.count_if(F.col("log_count") > 0),
            "log_count": F.sum("log_count"),
            "lift": F.sum("lift"),
        }
        # These keys were rare in training. If one is frequent here, adaptive execution splits the skewed partition.
        rare_scores = (
            common_scores.select("row", F.explode("others").alias("key"))
            .join(self.rare.hint("merge"), "key")
            .groupBy("row")
            .agg(*(value.alias(f"rare_{name}") for name, value in sums.items()))
        )
        n_known, log_count, lift = (
            F.col(name) + F.zeroifnull(f"rare_{name}") for name in sums
        )
        log_counts = log_count / _FIXED_POINT_SCALE + (
            F.col("n_tokens") - n_known
        ) * math.log10(PSEUDO_COUNT)
        base_score = log_counts - F.col("n_tokens") * math.log10(
            _root_total(self.n_tokens, self.n_distinct)
        )
        return join_by_key(
            common_scores.drop("others"), rare_scores, "row", "left"
        ).select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            base_score.alias("base_score"),
            (base_score + lift / _FIXED_POINT_SCALE).alias("score"),
        )


def fit_suffix_tree(
    docs: DataFrame,
    depth: int = 3,
    min_count: int = 5,
    penalty: float = 0.5,
    broadcast_rows: int = 1_000_000,
) -> SuffixTree:
    """Fit a tree with contexts of up to ``depth`` words on the full texts, after ASCII lowercasing.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size. Each level takes one
    pass, which counts all n-grams whose prefix and suffix are both frequent. A context passes the divergence test if
    its count times the Kullback-Leibler divergence from its suffix exceeds ``penalty`` times the log of that count per
    explicit next word. At most ``broadcast_rows`` words and n-grams are broadcast; this limit does not affect scores.

    A null or empty text adds one end marker, and duplicate rows are all counted. A tree fitted on empty input scores
    every text as 0.
    """
    texts = docs.select(text_or_empty().alias("text"))
    words = store(
        texts.mapInArrow(_count_words, "key bigint, is_token boolean, count bigint")
        .groupBy("key", "is_token")
        .agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = (
        words.where("is_token").agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    )
    root = words.withColumns(
        {
            "total": F.lit(_root_total(n_tokens, n_distinct)),
            "suffix": F.lit(None).cast("long"),
        }
    )
    level = root.where(F.col("count") >= min_count)
    levels = []
    while len(levels) < depth and (n_keys := level.count()):
        ngram_counts = _count_sequences(
            texts, len(levels) + 2, _Sieve.of(level, n_keys), n_tokens, min_count
        )
        level = store(_with_subsequence_counts(ngram_counts, level))
        levels.append(level)

    log_count = F.when(
        F.col("is_token"), _to_fixed_point(F.log10(F.col("count") + PSEUDO_COUNT))
    )
    weights = words.select(
        "key", "count", log_count.alias("log_count"), F.lit(0).alias("lift")
    )
    for lifts in _compute_lifts(levels, penalty):
        weights = weights.unionByName(lifts, allowMissingColumns=True)
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in ("log_count", "lift"))
    weights = store(weights.groupBy("key").agg(F.max("count").alias("count"), *sums))
    return SuffixTree(
        n_tokens, n_distinct, len(levels), *_split_by_count(weights, broadcast_rows)
    )


def _root_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + PSEUDO_COUNT * (n_distinct + 1)


def _to_fixed_point(value: Column) -> Column:
    return F.rint(value * _FIXED_POINT_SCALE).cast("long")


def _tokenize(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(START, pc.ascii_lower(texts), END, " ")
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded), np.uint64, len(words)
    ).view(np.int64)


def _combine_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from the keys of their contexts (all but the last word) and suffixes (all but the first)."""
    mixed = contexts.view(np.uint64) * 0x9E3779B97F4A7C15 + suffixes.view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return (mixed ^ mixed >> 31).view(np.int64)


def _tokenize_to_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys of all words and markers, and the index of the text each belongs to."""
    tokens = _tokenize(texts)
    words = tokens.values.dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(tokens.offsets.to_numpy())
    )
    return _hash_words(words.dictionary)[words.indices.to_numpy()], text_indices


def _is_within_text(text_indices: np.ndarray, length: int) -> np.ndarray:
    """Return whether each window of ``length`` words starts and ends in the same text."""
    end_text_indices = text_indices[length - 1 :]
    return text_indices[: len(end_text_indices)] == end_text_indices


def _group_into_lists(
    groups: np.ndarray, n_groups: int, *columns: np.ndarray
) -> list[pa.ListArray]:
    """Collect the values of each column into one list per group."""
    order = np.argsort(groups.astype(np.min_scalar_type(n_groups)), kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(groups, minlength=n_groups)))
    return [pa.ListArray.from_arrays(offsets, values[order]) for values in columns]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BATCH_BYTES):
        words, counts = pc.value_counts(_tokenize(batch["text"]).values).flatten()
        yield pa.record_batch(
            {
                "key": _hash_words(words),
                "is_token": pc.not_equal(words, START),
                "count": counts,
            }
        )


def _sum_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the key, context, suffix and total count of each distinct n-gram."""
    keys = _combine_keys(contexts, suffixes)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return (
        keys[starts],
        contexts[order[starts]],
        suffixes[order[starts]],
        np.add.reduceat(counts[order], starts),
    )


def _pack_into_buckets(
    n_buckets: int, keys: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Bucket the columns by key and pack them into one row of arrays per non-empty bucket."""
    groups, buckets = pd.factorize(keys % n_buckets)
    return pa.record_batch(
        [*_group_into_lists(groups, len(buckets), *columns), pa.array(buckets)],
        names=[*_PACKED, "bucket"],
    )


def _sum_packed_counts(packed: pa.Table) -> tuple[np.ndarray, ...]:
    return _sum_counts(*(pc.list_flatten(packed[name]).to_numpy() for name in _PACKED))


def _split_buckets(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _pack_into_buckets(n_buckets, *_sum_packed_counts(pa.table(batch)))
        for batch in batches
    )


def _count_sequences(
    texts: DataFrame, length: int, parts: _Sieve, n_tokens: int, min_count: int
) -> DataFrame:
    """Return ``(key, context, suffix, count)`` for the frequent n-grams of ``length`` words.

    There are nearly as many candidates as tokens, so they are bucketed by key and shuffled as arrays. The fan-out per
    batch is bounded. If the corpus needs more buckets, additional shuffles subdivide each one.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(parts.cells)
    min_buckets = n_tokens // _BUCKET_TOKENS + 1
    n_shuffles = max(1, math.ceil(math.log(min_buckets, _MOST_FAN_OUT)))
    fan_out = math.ceil(min_buckets ** (1 / n_shuffles))

    def count_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, text_indices = _tokenize_to_keys(batch["text"])
        for _ in range(length - 2):
            keys = _combine_keys(keys[:-1], keys[1:])
        in_filter = _Sieve(broadcast_filter.value).passes(keys)
        starts = np.flatnonzero(
            in_filter[:-1] & in_filter[1:] & _is_within_text(text_indices, length)
        )
        return _pack_into_buckets(
            fan_out,
            *_sum_counts(keys[starts], keys[starts + 1], np.ones(len(starts), np.int8)),
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(count_candidates, rebatch(batches, _SEQUENCE_BATCH_BYTES))

    def aggregate_frequent(bucket: pa.Table) -> pa.Table:
        totals = _sum_packed_counts(bucket)
        return pa.table(list(totals), names=["key", *_PACKED]).filter(
            totals[-1] >= min_count
        )

    packed = texts.mapInArrow(count_partition, _PACKED_SCHEMA)
    for stage in range(1, n_shuffles):
        # Salt each bucket that still needs splitting across as many tasks as it will have sub-buckets.
        salted = packed.withColumn(
            "salt", F.spark_partition_id() % fan_out ** (n_shuffles - stage)
        )
        split = functools.partial(_split_buckets, fan_out ** (stage + 1))
        packed = (
            salted.repartition("bucket", "salt")
            .sortWithinPartitions("bucket")
            .mapInArrow(split, _PACKED_SCHEMA)
        )
    return packed.groupBy("bucket").applyInArrow(
        aggregate_frequent, "key bigint, context bigint, suffix bigint, count bigint"
    )


def _with_subsequence_counts(ngrams: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Add the context's count (``total``) and suffix (``parent``), and the count and total of the n-gram's suffix."""
    contexts = previous_level.selectExpr(
        "key as context", "count as total", "suffix as parent"
    )
    suffixes = previous_level.selectExpr(
        "key as suffix", "count as suffix_count", "total as suffix_total"
    )
    # Adaptive execution handles the skew from contexts and suffixes shared by many n-grams.
    return ngrams.join(contexts.hint("merge"), "context").join(
        suffixes.hint("merge"), "suffix"
    )


def _compute_lifts(levels: Sequence[DataFrame], penalty: float) -> Iterator[DataFrame]:
    """Yield ``(key, count, lift)`` tables for the retained contexts and their explicit n-grams.

    A context adds its back-off weight to any following word. An explicit n-gram cancels that weight and adds its gain
    over its suffix. The suffixes of a retained context are also retained, so the terms sum to the longest one's lift.
    """
    retained = None
    for depth, level in reversed(list(enumerate(levels))):
        smoothing = -DISCOUNT if depth else PSEUDO_COUNT
        total = F.col("total")
        n_explicit = F.count("*")
        discounted = F.col("count") - DISCOUNT
        gain = (
            discounted
            / total
            / ((F.col("suffix_count") + smoothing) / F.col("suffix_total"))
        )
        backoff_mass = total - F.sum("count") + DISCOUNT * n_explicit
        backoff = (
            backoff_mass
            / total
            / (
                1
                - (F.sum("suffix_count") + smoothing * n_explicit)
                / F.col("suffix_total")
            )
        )
        # Decimal sums are exact, so the result does not depend on summation order.
        divergence = F.sum(
            (discounted * F.log(gain)).cast("decimal(28, 12)")
        ) + backoff_mass * F.log(backoff)
        nodes = level.groupBy("context", "parent", "total", "suffix_total").agg(
            _to_fixed_point(F.log10(backoff)).alias("backoff"),
            (divergence > penalty * n_explicit * F.log(total)).alias("passes"),
        )
        if retained is None:
            retained = store(nodes.where("passes"))
        else:
            parents = (
                retained.selectExpr("parent as context")
                .distinct()
                .withColumn("is_parent", F.lit(True))
            )
            retained = store(
                join_by_key(nodes, parents, "context", "left").where(
                    "passes or is_parent"
                )
            )
        yield retained.selectExpr("context as key", "total as count", "backoff as lift")
        ngrams = level.join(
            retained.select("context", "backoff").hint("merge"), "context"
        )
        yield ngrams.select(
            "key",
            "count",
            (_to_fixed_point(F.log10(gain)) - F.col("backoff")).alias("lift"),
        )


def _split_by_count(
    weights: DataFrame, max_common_rows: int
) -> tuple[pa.Table, DataFrame, _Sieve]:
    """Collect up to ``max_common_rows`` most common rows. Return them, the rare rows and a Bloom filter of rare keys."""
    histogram = (
        weights.groupBy(F.floor(F.log2("count")))
        .agg(F.max("count"), F.count("*"))
        .collect()
    )
    n_rows = n_rare = cutoff = 0
    for _, max_count, bin_size in sorted(histogram, reverse=True):
        n_rows += bin_size
        if n_rows > max_common_rows:
            n_rare, cutoff = n_rare + bin_size, max(cutoff, max_count)
    common, rare = (
        weights.where(predicate).drop("count")
        for predicate in (f"count > {cutoff}", f"count <= {cutoff}")
    )
    return common.toArrow().combine_chunks(), rare, _Sieve.of(rare, n_rare)


def _score_common(
    batch: pa.RecordBatch,
    index: pd.Index,
    common: pa.Table,
    rare_filter: _Sieve,
    depth: int,
) -> pa.RecordBatch:
    """Sum the weights of each text's common words and n-grams, and collect its candidate keys for the rare table."""
    keys, text_indices = _tokenize_to_keys(batch["text"])
    log_counts = common["log_count"].to_numpy()
    weights = {
        "n_known": np.sign(log_counts),
        "log_count": log_counts,
        "lift": common["lift"].to_numpy(),
    }
    sums = {name: np.zeros(len(batch), np.int64) for name in weights}
    rare_text_indices = []
    rare_keys = []
    has_previous = np.append(False, _is_within_text(text_indices, 2))
    matches, rare_candidates = np.arange(len(keys)), np.arange(0)
    for context_length in range(depth + 1):
        if context_length:
            # A stored n-gram's suffix is also stored and at least as common, so only extend matches and candidates.
            keys = _combine_keys(keys[:-1], keys[1:])
            matches, rare_candidates = (
                starts[has_previous[starts]] - 1
                for starts in (matches, rare_candidates)
            )
        rows = index.get_indexer(keys[matches])
        is_common = rows != _ABSENT
        matches, rare_candidates, rows = (
            matches[is_common],
            np.append(rare_candidates, matches[~is_common]),
            rows[is_common],
        )
        for name, values in weights.items():
            np.add.at(sums[name], text_indices[matches], values[rows])
        rare_candidates = rare_candidates[rare_filter.passes(keys[rare_candidates])]
        rare_text_indices.append(text_indices[rare_candidates])
        rare_keys.append(keys[rare_candidates])
    (rare_candidates,) = _group_into_lists(
        np.concatenate(rare_text_indices), len(batch), np.concatenate(rare_keys)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.bincount(text_indices) - 1,
            **sums,
            "others": rare_candidates,
        }
    )
