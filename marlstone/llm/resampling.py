"""Select documents that resemble a target corpus using importance resampling (Xie et al. 2023).

Both corpora are modeled as bags of hashed word n-grams. A document's weight is the mean log ratio of its features'
smoothed frequencies in the target and source corpora. Adding Gumbel noise and taking the top scores samples without
replacement, in proportion to ``exp(weight)``. Logarithms are stored as fixed-point integers (thousandths), so sums do
not depend on evaluation order.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.llm.crc import crc32
from marlstone.llm.documents import (
    get_bytes_and_offsets,
    pack_columns,
    rebatch,
    row_key,
    text_or_empty,
    unpack_columns,
)
from marlstone.operators.joins import lookup_join
from marlstone.operators.ordering import with_row_number
from marlstone.workspace import run_concurrently, store

SCALE = 1000

_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps space-joined n-grams of ``shortest`` to ``longest`` words to ``buckets`` by CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count and each n-gram's text index and bucket. Duplicate n-grams are hashed once."""
        words, text_ids = _words(texts)
        features = []
        for n in range(self.shortest, self.longest + 1):
            n_ngrams = max(len(words) - n + 1, 0)
            shifted_words = [
                words.slice(min(offset, len(words)), n_ngrams) for offset in range(n)
            ]
            ngrams = (
                pc.binary_join_element_wise(*shifted_words, pa.scalar(b" ", words.type))
                if n > 1
                else words
            )
            encoded = ngrams.dictionary_encode()
            is_same_text = text_ids[:n_ngrams] == text_ids[n - 1 :]
            buckets = (
                crc32(*get_bytes_and_offsets(encoded.dictionary)).astype(np.intp)
                % self.buckets
            )
            features.append(
                (
                    text_ids[:n_ngrams][is_same_text],
                    buckets[encoded.indices.to_numpy()[is_same_text]],
                )
            )
        return np.bincount(text_ids, minlength=len(texts)), *map(
            np.concatenate, zip(*features, strict=True)
        )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count features per bucket over the full text of all documents, pre-aggregating within each partition."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in rebatch(batches, _BATCH_BYTES):
                counts += np.bincount(
                    self.of_texts(batch["text"])[-1], minlength=self.buckets
                )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partials = docs.select(text_or_empty().alias("text")).mapInArrow(
            count_partition, "bucket bigint, count bigint"
        )
        bucket_totals = partials.groupBy("bucket").sum("count").toArrow()
        counts = np.zeros(self.buckets, np.int64)
        counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
        return counts


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts into a flat array of words, and return it with the index of each word's text."""
    data, text_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[text_offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = data[is_word_byte]
    word_offsets = np.flatnonzero(np.append(is_word_start[is_word_byte], True))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    text_ids = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(np.flatnonzero(is_word_start), text_offsets)),
    )
    return pa.Array.from_buffers(pa.large_binary(), len(text_ids), buffers), text_ids


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weights: ``gains`` holds the log ratio of target to source frequency per bucket of ``features``."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
    ) -> "ImportanceModel":
        """Fit on every ``text`` of both corpora with add-one smoothing. An empty corpus has uniform frequencies."""
        counts = run_concurrently(
            docs.sparkSession,
            (functools.partial(features.count, df) for df in (docs, target)),
        )
        (src_counts, src_total), (tgt_counts, tgt_total) = (
            (c + 1.0, float(c.sum() + len(c))) for c in counts
        )
        return cls(
            features,
            np.floor(
                SCALE * np.log(tgt_counts * src_total / (src_counts * tgt_total))
            ).astype(np.int64),
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's key ``doc``, ``n_words``, ``n_features`` and ``weight`` (the floored mean log ratio)."""

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, _BATCH_BYTES):
                n_words, text_ids, buckets = self.features.of_texts(batch["text"])
                n_features = np.bincount(text_ids, minlength=len(batch))
                sums = np.zeros(len(batch), np.int64)
                np.add.at(sums, text_ids, self.gains[buckets])
                stats = {
                    "n_words": n_words,
                    "n_features": n_features,
                    "weight": sums // np.maximum(n_features, 1),
                }
                yield pa.record_batch({"doc": batch["doc"], **stats})

        texts = docs.select(row_key().alias("doc"), text_or_empty().alias("text"))
        key_type = texts.schema["doc"].dataType.simpleString()
        return texts.mapInArrow(
            compute_weights,
            f"doc {key_type}, n_words bigint, n_features bigint, weight bigint",
        )

    def rank(
        self, docs: DataFrame, fraction: Fraction, fewest_words: int = 20, seed: int = 0
    ) -> DataFrame:
        """Return the columns of ``weigh`` plus a ``score`` and a 1-based ``rank``, which is null for unsampled rows.

        Samples ``fraction`` of the rows with at least ``fewest_words`` words, rounded down. Ties are broken by
        ascending id, nulls last. A null or empty text has no features and weight 0. The noise depends only on ``seed``
        and the id, so duplicate rows get consecutive ranks. Text is never shuffled, and other columns are ignored.
        """
        scored = store(
            self.weigh(docs).withColumn(
                "score", F.col("weight") + gumbel_noise(seed, F.col("doc.id"))
            )
        )
        is_eligible = F.col("n_words") >= fewest_words
        # The last sort key spreads duplicate rows across range partitions to avoid skew.
        sort_keys = [
            F.desc("score"),
            F.asc_nulls_last("doc.id"),
            "doc.text_hash",
            "origin",
        ]
        eligible = scored.filter(is_eligible).withColumn(
            "origin", F.spark_partition_id()
        )
        rank = F.when(
            F.col("place") * fraction.denominator <= F.col("rows") * fraction.numerator,
            F.col("place"),
        )
        ranked = with_row_number(eligible, sort_keys, "place", size="rows").select(
            *scored.columns, rank.alias("rank")
        )
        return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)

    def resample(
        self, docs: DataFrame, fraction: Fraction, **options: int
    ) -> DataFrame:
        """Return the rows sampled by ``rank`` with all their columns, adding or overwriting the ``rank`` column.

        Rows with the same id and text count as duplicates, and any one of them may be returned for those sampled.
        """
        sampled = store(
            self.rank(docs, fraction, **options)
            .filter("rank is not null")
            .select("doc", "rank")
        )
        matched = lookup_join(
            pack_columns(docs, doc=row_key()),
            sampled.select("doc").distinct(),
            ["doc"],
            "left_semi",
        )
        return unpack_columns(
            lookup_join(
                sampled, store(matched.dropDuplicates(["doc"])), ["doc"], "inner"
            ),
            rank=F.col("rank"),
        )


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Return deterministic standard Gumbel noise, in thousandths.

    The noise is derived from the first 32 bits of the SHA-256 of the seed and id. A null id hashes as an empty string.
    """
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), text_or_empty(doc_id.cast("string"))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))
