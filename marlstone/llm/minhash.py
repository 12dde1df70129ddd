"""One-permutation MinHash document fingerprints, implemented as column expressions that need no shuffle.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang 2012). An empty bin is filled from the first non-empty bin in its own random probe sequence, which is the same for
all documents (optimal densification, Shrivastava 2017). Only the low bits of each bin are stored, and the similarity
estimate is corrected for chance collisions (b-bit MinHash, Li and König 2010).
"""

import functools
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marlstone.functions.arrays import evaluate_once
from marlstone.llm.documents import words

# After this many probes hit empty bins, densification falls back to ranking the non-empty bins directly.
_PROBES = 12


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of ``bins * bits`` bits over the set of lowercased word shingles."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "Bins and bits (up to 16) must be powers of two that fill at least 64 bits."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, packed into an array of 64-bit integers.

        The result depends only on the text. A text shorter than one shingle is treated as a single shingle, so null,
        empty and blank texts share a fingerprint that is dissimilar to all others.
        """
        word_hashes = F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))
        minima = evaluate_once(
            evaluate_once(word_hashes, self._sorted_shingles), self._bin_minima
        )
        return evaluate_once(
            minima,
            lambda values: evaluate_once(
                self._by_bin(values), lambda bins: self._packed(bins, values)
            ),
        )

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                functools.reduce(Column.bitwiseOR, shifted).bitwiseAND(low_bit_mask)
            )

        num_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        return F.greatest(
            1 - num_mismatches / (self.bins * (1 - 2.0**-self.bits)), F.lit(0.0)
        )

    def _bin(self, value: Column) -> Column:
        return (F.shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _sorted_shingles(self, word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(word_hashes, start + i) for i in range(self.shingle_words))
            )

        last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        return F.sort_array(F.transform(F.sequence(F.lit(0), last_start), hash_shingle))

    def _bin_minima(self, hashes: Column) -> Column:
        return F.filter(
            hashes,
            lambda value, i: (i == 0)
            | (self._bin(value) != self._bin(F.get(hashes, i - 1))),
        )

    def _by_bin(self, minima: Column) -> Column:
        """Expand the minima into an array indexed by bin, with nulls for the empty bins between them."""

        def pad_with_nulls(value: Column, i: Column) -> Column:
            previous_bin = F.coalesce(self._bin(F.get(minima, i - 1)), F.lit(-1))
            return F.concat(
                F.array_repeat(
                    F.lit(None).cast("long"), self._bin(value) - previous_bin - 1
                ),
                F.array(value),
            )

        return F.flatten(F.transform(minima, pad_with_nulls))

    def _packed(self, bins: Column, minima: Column) -> Column:
        def densify(bin_index: Column) -> Column:
            probes = (
                F.pmod(F.xxhash64(bin_index, F.lit(-probe)), F.lit(self.bins))
                for probe in range(1, _PROBES + 1)
            )
            ranked = F.transform(
                minima,
                lambda value: F.struct(
                    F.xxhash64(bin_index, self._bin(value)), value.alias("value")
                ),
            )
            fill_value = F.coalesce(
                *(F.get(bins, probe.cast("int")) for probe in probes),
                F.array_min(ranked)["value"]
            )
            # Rehash with the bin index so each densified bin gets its own low bits and collisions stay independent.
            return F.coalesce(F.get(bins, bin_index), F.xxhash64(bin_index, fill_value))

        def append_bin(acc: Column, bin_index: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(
                densify(bin_index).bitwiseAND((1 << self.bits) - 1)
            )

        bins_per_word = 64 // self.bits
        start_bins = F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word))
        zero = F.lit(0).cast("long")
        return F.transform(
            start_bins,
            lambda start: F.aggregate(
                F.sequence(start, start + bins_per_word - 1), zero, append_bin
            ),
        )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string, with 16 digits per integer."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
