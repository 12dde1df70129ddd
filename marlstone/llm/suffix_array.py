"""Exact substring deduplication using a distributed sparse suffix array.

Every window of ``length`` bytes is anchored at its minimizer, the position whose next eight bytes have the lowest hash
(Roberts et al. 2004). Equal windows have their anchors at the same offset, so only suffixes that start at an anchor
need sorting. Each suffix is shuffled with the bytes of the windows it anchors, which costs about three bytes per byte
of text, compared with a hundred for a full suffix array.

Suffixes are range-partitioned by prefix using sampled range bounds. Each bucket sorts its suffixes with multikey
quicksort, then sorts the windows of suffixes that share a prefix. A skewed prefix that occurs as several range bounds
is salted across that many buckets, and the first occurrences of its windows are then compared across those buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlstone.functions.arrays import evaluate_once
from marlstone.llm.documents import (
    get_bytes_and_offsets,
    pack_columns,
    rebatch,
    text_or_empty,
    unpack_columns,
)
from marlstone.llm.multikey import SYMBOL_BYTES, rank_substrings, view_as_symbols
from marlstone.operators.batches import concat_ranges
from marlstone.operators.joins import lookup_join
from marlstone.operators.ordering import with_row_number
from marlstone.workspace import materialize, get_shuffle_partitions

SAMPLES_PER_BUCKET = 512
MAX_BUCKETS = 1 << 22
WINDOWS_AT_ONCE = 200_000

_BATCH_BYTES = 8 << 20
_SCAN_BYTES = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_MATCH_SCHEMA = "doc bigint, variant bigint, start int, end int, undecided binary"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, suffixes_per_bucket: int = 200_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Substrings may overlap, never span
    documents and are matched against the original input. Adds ``removed``, the merged spans as ``(start, end)`` byte
    offsets, and ``kept``, the remaining UTF-8 bytes; a span boundary may split a multi-byte character. Each task sorts
    about ``suffixes_per_bucket`` suffixes at a time.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by text hash.
    Rows with the same id and text count as one document and get the same result. Existing ``removed`` and ``kept``
    columns are overwritten. Empty input produces empty output.
    """
    if not SYMBOL_BYTES <= length <= 4096:
        raise ValueError("The length must be from 8 to 4,096 bytes.")
    index = _SparseIndex(length, suffixes_per_bucket)
    keyed_docs = _with_document_order(docs)
    texts = keyed_docs.select("doc", "variant", "text").filter(
        F.octet_length("text") >= length
    )
    range_bounds = _sample_range_bounds(texts, index)
    broadcast_bounds = docs.sparkSession.sparkContext.broadcast(range_bounds)
    matches = (
        texts.mapInArrow(
            lambda batches: index.route(batches, broadcast_bounds.value),
            "bucket int, suffixes binary",
        )
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: index.search(bucket, broadcast_bounds.value), _MATCH_SCHEMA
        )
    )
    if (range_bounds[1:] == range_bounds[:-1]).any():
        matches = _compare_across_boundaries(materialize(matches), length)
    sorted_offsets = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")
    )
    spans = matches.groupBy("doc", "variant").agg(*sorted_offsets)
    merged_spans = materialize(
        spans.select(
            "doc", "variant", _merge_spans(F.col("start"), F.col("end")).alias("runs")
        )
    )
    removed = F.coalesce("runs", F.array())
    return unpack_columns(
        lookup_join(keyed_docs, merged_spans, ["doc", "variant"]),
        removed=removed,
        kept=_remove_spans(F.col("text"), removed),
    )


def _with_document_order(docs: DataFrame) -> DataFrame:
    """Add the ``(doc, variant)`` key that defines corpus order. Unique ids get variant 0, which compresses well."""
    id_nulls_last = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    packed = pack_columns(docs, doc=id_nulls_last, text=text_or_empty().cast("binary"))
    duplicate_ids = materialize(packed.groupBy("doc").count().filter("count > 1"))
    variant = F.when(F.col("count").isNotNull(), F.xxhash64("text")).otherwise(0)
    return lookup_join(packed, duplicate_ids, ["doc"]).select(
        "row", "doc", variant.alias("variant"), "text"
    )


def _sample_range_bounds(texts: DataFrame, index: "_SparseIndex") -> np.ndarray:
    """Return fewer than ``MAX_BUCKETS`` range bounds, evenly spaced over a sorted sample of suffix prefixes."""
    prefixes = texts.mapInArrow(index.sample, "lead binary")
    sample = materialize(prefixes.withColumn("tie", F.monotonically_increasing_id()))
    n_samples = sample.count()
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(n_samples * index.sampling_step / index.bucket_suffixes),
    )
    # With too few samples per bucket, a suffix that happened to be sampled twice would be mistaken for skew.
    step = max(4, math.ceil(n_samples / min(n_buckets, MAX_BUCKETS)))
    bounds = with_row_number(sample, ["lead", "tie"], "place").filter(
        f"place % {step} = 0 and place < {n_samples}"
    )
    return np.sort(
        np.array(bounds.select("lead").toArrow()["lead"].to_pylist(), index.lead_type)
    )


def _compare_across_boundaries(matches: DataFrame, length: int) -> DataFrame:
    """Find cross-bucket duplicates among the windows that were first occurrences in their own bucket.

    Each bucket emits a given window only once, so the window partitions stay small.
    """
    windows = (
        matches.filter(F.col("undecided").isNotNull())
        .withColumn(
            "shift",
            F.explode(F.sequence(F.lit(0), F.col("end") - F.col("start") - length)),
        )
        .withColumn("window", F.substr("undecided", F.col("shift") + 1, F.lit(length)))
        .withColumn("start", F.col("start") + F.col("shift"))
        .withColumn(
            "turn",
            F.rank().over(
                Window.partitionBy("window").orderBy("doc", "variant", "start")
            ),
        )
    )
    duplicates = windows.filter("turn > 1").select(
        "doc", "variant", "start", (F.col("start") + length).alias("end")
    )
    return (
        matches.filter(F.col("undecided").isNull()).drop("undecided").union(duplicates)
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted arrays of their starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.octet_length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
        )

    return F.concat_ws("", evaluate_once(text, extract_gaps)).cast("binary")


@dataclass(frozen=True)
class _SparseIndex:
    """Executor-side logic for sampling, partitioning and searching suffixes at a fixed window length."""

    length: int
    bucket_suffixes: int

    @property
    def lead_type(self) -> np.dtype:
        """The dtype of a suffix's prefix, which is contained in every window that the suffix anchors."""
        return np.dtype(f"S{min(24, max(SYMBOL_BYTES, self.length // 4))}")

    @property
    def offsets(self) -> int:
        """The number of possible anchor offsets in a window, which is also the maximum number of windows per anchor."""
        return self.length - self.lead_type.itemsize + 1

    @property
    def suffix_type(self) -> np.dtype:
        """The dtype of a suffix record: first window position, anchor offset in that window, window count and bytes."""
        position_fields = [("doc", "<i8"), ("variant", "<i8"), ("start", "<i4")]
        content_fields = [
            ("windows", "<i2"),
            ("bytes", "u1", self.length + self.offsets - 1),
        ]
        return np.dtype([*position_fields, ("anchor", "<i2"), *content_fields])

    @property
    def sampling_step(self) -> int:
        return max(1, self.bucket_suffixes // SAMPLES_PER_BUCKET)

    def sample(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sample about one in every ``sampling_step`` suffixes and yield their prefixes."""
        for batch in rebatch(batches, _BATCH_BYTES):
            data, text_offsets = get_bytes_and_offsets(batch["text"])
            doc_ids, prefixes = batch["doc"].to_numpy(), []
            for rows, starts, anchors, _ in self._anchored(data, text_offsets):
                sampled_positions = (starts + anchors)[
                    _hash_positions(doc_ids[rows], starts) % self.sampling_step == 0
                ]
                prefixes += [
                    data[pos : pos + self.lead_type.itemsize].tobytes()
                    for pos in sampled_positions
                ]
            yield pa.record_batch({"lead": pa.array(prefixes, pa.binary())})

    def route(
        self, batches: Iterator[pa.RecordBatch], range_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Range-partition the suffixes of the texts and yield them serialized and compressed per bucket."""
        buffer, n_buffered = [], 0
        for batch in rebatch(batches, _BATCH_BYTES):
            for suffixes, prefixes, salts in self._suffixes(batch):
                low, high = (
                    np.searchsorted(range_bounds, prefixes, side)
                    for side in ("left", "right")
                )
                buffer.append((suffixes, low + salts % np.maximum(high - low, 1)))
                n_buffered += len(suffixes)
                if n_buffered >= WINDOWS_AT_ONCE:
                    yield _packed(buffer)
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield _packed(buffer)

    def search(self, bucket: pa.Table, range_bounds: np.ndarray) -> pa.Table:
        """Return the spans of a bucket's duplicate windows, and of windows that still need a cross-bucket check."""
        data = np.frombuffer(
            b"".join(
                zstandard.decompress(blob.as_buffer()) for blob in bucket["suffixes"]
            ),
            np.uint8,
        )
        suffixes = data.view(self.suffix_type)
        byte_offsets = (
            np.arange(len(suffixes)) * suffixes.itemsize
            + self.suffix_type.fields["bytes"][1]
        )
        prefix_starts = byte_offsets + suffixes["anchor"]
        prefix_length = self.lead_type.itemsize
        bucket_id = bucket["bucket"][0].as_py()
        nearby_bounds = range_bounds[max(bucket_id - 1, 0) : bucket_id + 2]
        is_salted = np.isin(
            self._leads(data, prefix_starts),
            nearby_bounds[1:][nearby_bounds[1:] == nearby_bounds[:-1]],
        )
        ranks = rank_substrings(data, prefix_starts, prefix_length)
        candidates = np.flatnonzero((np.bincount(ranks)[ranks] > 1) | is_salted)
        candidates = candidates[
            np.lexsort(
                [suffixes[name][candidates] for name in ("start", "variant", "doc")]
            )
        ]
        is_duplicate, is_first = self._compare(
            data, suffixes[candidates], byte_offsets[candidates], ranks[candidates]
        )
        duplicates = self._runs(suffixes[candidates], is_duplicate, with_bytes=False)
        unresolved = self._runs(
            suffixes[candidates[is_salted[candidates]]],
            is_first[is_salted[candidates]],
            with_bytes=True,
        )
        return pa.concat_tables([duplicates, unresolved])

    def _anchored(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row index, start, anchor offset and window count of each run of windows that share an anchor."""
        symbols = view_as_symbols(data)
        scan_end = len(data) - self.length + 1
        boundaries = np.sort(np.append(text_offsets, text_offsets - self.length + 1))
        for low in range(0, scan_end, _SCAN_BYTES):
            high = min(low + _SCAN_BYTES, scan_end)
            hashes = symbols[low : high + self.offsets - 1] * _ODD_MULTIPLIER
            minimizers = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            width = 1
            while width < self.offsets:
                step = min(width, self.offsets - width)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                width = width + step
            is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
            is_run_start[
                boundaries[slice(*np.searchsorted(boundaries, [low, high]))] - low
            ] = True
            starts = np.flatnonzero(is_run_start)
            anchors = (minimizers[starts] & _POSITION_MASK).astype(np.intp) - starts
            n_windows = np.diff(starts, append=high - low)
            rows = np.searchsorted(text_offsets, low + starts, "right") - 1
            in_bounds = low + starts + self.length <= text_offsets[rows + 1]
            yield rows[in_bounds], low + starts[in_bounds], anchors[
                in_bounds
            ], n_windows[in_bounds]

    def _leads(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            sliding_window_view(data, self.lead_type.itemsize)[positions]
            .view(self.lead_type)
            .ravel()
        )

    def _suffixes(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield a batch's suffix records with their prefixes and salts. Salts do not depend on how rows are batched."""
        data, text_offsets = get_bytes_and_offsets(batch["text"])
        doc_ids = batch["doc"].to_numpy()
        variants = batch["variant"].to_numpy()
        width = self.length + self.offsets - 1
        segments = sliding_window_view(np.pad(data, (0, width)), width)
        masks = np.tri(self.offsets, width, self.length - 1, dtype=np.uint8) * 0xFF
        for rows, starts, anchors, n_windows in self._anchored(data, text_offsets):
            content = segments[starts] & masks[n_windows - 1]
            fields = (
                doc_ids[rows],
                variants[rows],
                starts - text_offsets[rows],
                anchors,
                n_windows,
                content,
            )
            suffixes = np.empty(len(rows), self.suffix_type)
            for name, values in zip(self.suffix_type.names, fields, strict=True):
                suffixes[name] = values
            yield suffixes, self._leads(data, starts + anchors), _hash_positions(
                fields[0] ^ fields[1], fields[2] + anchors
            )

    def _compare(
        self,
        data: np.ndarray,
        suffixes: np.ndarray,
        byte_offsets: np.ndarray,
        prefix_ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-window masks of duplicates and first occurrences. ``suffixes`` must be in corpus order."""
        is_new_doc = np.ones(len(suffixes), bool)
        is_new_doc[1:] = (
            suffixes[["doc", "variant"]][1:] != suffixes[["doc", "variant"]][:-1]
        )
        positions = (np.cumsum(is_new_doc) << 32) + suffixes["start"]
        n_windows = suffixes["windows"].astype(np.intp)
        # Most duplicates are whole suffix records with the same window count and bytes as an earlier one.
        count_bytes = self.suffix_type["windows"].itemsize
        ranks = rank_substrings(
            data,
            byte_offsets - count_bytes,
            count_bytes + self.suffix_type["bytes"].itemsize,
            prefix_ranks,
        )
        _, distinct, inverse = np.unique(ranks, return_index=True, return_inverse=True)
        is_duplicate = (positions > positions[distinct][inverse])[:, None] & (
            np.arange(self.offsets) < n_windows[:, None]
        )
        is_first = np.zeros_like(is_duplicate)
        # Equal windows have the same anchor offset, so the offsets can be processed in independent chunks.
        n_chunks = min(self.offsets, 1 + n_windows[distinct].sum() // WINDOWS_AT_ONCE)
        anchors = suffixes["anchor"][distinct].astype(np.intp)
        for offsets in np.array_split(np.arange(self.offsets), n_chunks):
            low, high = (
                np.clip(anchors - offset, 0, n_windows[distinct])
                for offset in (offsets[-1], offsets[0] - 1)
            )
            rows = np.repeat(distinct, high - low)
            shifts = concat_ranges(low, high - low)
            group_keys = (
                prefix_ranks[rows] * self.offsets
                + np.repeat(anchors, high - low)
                - shifts
            )
            ranks = rank_substrings(
                data, byte_offsets[rows] + shifts, self.length, group_keys
            )
            starts = positions[rows] + shifts
            earliest = np.full(len(ranks), np.iinfo(np.int64).max)
            np.minimum.at(earliest, ranks, starts)
            is_duplicate[rows, shifts], is_first[rows, shifts] = (
                starts > earliest[ranks],
                starts == earliest[ranks],
            )
        return is_duplicate, is_first

    def _runs(
        self, suffixes: np.ndarray, window_mask: np.ndarray, with_bytes: bool
    ) -> pa.Table:
        """Return the text span covered by each run of consecutive windows selected by ``window_mask``."""
        rows, shifts = np.nonzero(
            np.diff(window_mask, axis=1, prepend=False, append=False)
        )
        records = suffixes[rows[::2]]
        low = shifts[::2]
        high = shifts[1::2] + self.length - 1
        content = (
            data[start:end].tobytes()
            for data, start, end in zip(records["bytes"], low, high, strict=True)
        )
        return pa.table(
            {
                "doc": records["doc"].copy(),
                "variant": records["variant"].copy(),
                "start": (records["start"] + low).astype(np.int32),
                "end": (records["start"] + high).astype(np.int32),
                "undecided": (
                    pa.array(content, pa.binary())
                    if with_bytes
                    else pa.nulls(len(records), pa.binary())
                ),
            }
        )


def _hash_positions(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    mixed = (
        doc_ids.astype(np.uint64) * _ODD_MULTIPLIER + starts.astype(np.uint64)
    ) * _ODD_MULTIPLIER
    return ((mixed ^ mixed >> 32) * _ODD_MULTIPLIER >> 33).astype(np.intp)


def _packed(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    records = np.concatenate(
        [
            suffixes.view(np.uint8).reshape(-1, suffixes.itemsize)
            for suffixes, _ in buffer
        ]
    )
    buckets = np.concatenate([buckets for _, buckets in buffer])
    order = np.argsort(buckets, kind="stable")
    compressor = zstandard.ZstdCompressor()
    bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
    blobs = [
        compressor.compress(records[rows].tobytes())
        for rows in np.split(order, bucket_starts[1:])
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "suffixes": pa.array(blobs, pa.binary()),
        }
    )
