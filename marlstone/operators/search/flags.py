"""Exact Euclidean nearest neighbours of ``features`` that begin with many binary flags.

Uses multi-index hashing (Norouzi et al. 2012). The flags are packed into a bitmask, and the Hamming distance between
two masks is a lower bound on the rows' squared distance. The mask is split into bands. Search step ``s`` probes the
rows that differ in exactly ``s // bands`` bits of band ``s % bands``, so after it all rows within Hamming distance
``s`` have been covered. A query stops once the step exceeds its radius.

Rows that share a band value are sorted by Hamming weight, their distance from the all-zero mask. By the triangle
inequality, a query only needs to check rows whose weight differs from that of the probed mask by at most the
remaining radius: its radius minus the number of bits flipped in this step.
"""

import functools
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.operators.batches import chunk_slices, dense_matrix
from marlstone.operators.joins import join_by_key
from marlstone.operators.search.closest import (
    SLACK,
    Pairs,
    as_points,
    as_targets,
    improve_matches,
    merge_matches,
    search_cells,
    with_answers,
    within_reach,
)
from marlstone.workspace import materialize

MAX_FLAGS = 63
MAX_BAND_WIDTH = 17
POINTS_PER_CELL = 2048

# Prime modulus: masks with the same band key and Hamming weight (a ring) are hashed into this many positions.
_POSITIONS_PER_RING = 2**31 - 1


@dataclass(frozen=True)
class Bands:
    """A split of a ``flags``-bit mask into ``count`` contiguous bands of nearly equal width."""

    flags: int
    count: int

    @classmethod
    def for_points(cls, flags: int, points: int) -> "Bands":
        """Create bands with about as many possible values as there are points. This affects only search speed."""
        return cls(
            flags, math.ceil(flags / min(max(points.bit_length(), 4), MAX_BAND_WIDTH))
        )

    def _extents(self) -> list[tuple[int, int]]:
        return list(
            itertools.pairwise(
                self.flags * band // self.count for band in range(self.count + 1)
            )
        )

    def keys(self) -> Column:
        """Return one key per band: the band index followed by that band's bits of the row's ``mask``."""
        values = (
            F.shiftright("mask", low).bitwiseAND((1 << high - low) - 1)
            for low, high in self._extents()
        )
        return F.array(
            *(value + (band << MAX_BAND_WIDTH) for band, value in enumerate(values))
        )

    def flips(self, spark: SparkSession) -> DataFrame:
        """Return every XOR pattern (``flip``) of each band, with the ``step`` that probes it.

        There are at most ``2 ** MAX_BAND_WIDTH`` per band. ``mask_flip`` is the pattern shifted to the band's
        offset in the full mask.
        """
        widths = F.posexplode(
            F.lit([high - low for low, high in self._extents()])
        ).alias("band", "width")
        flips_df = spark.range(1, numPartitions=1).select(widths)
        flips_df = flips_df.withColumn(
            "flip", F.explode(F.expr("sequence(0, shiftleft(1, width) - 1)"))
        )
        lowest_bit = F.lit([1 << low for low, _ in self._extents()])[
            F.col("band")
        ].cast("long")
        step = F.bit_count("flip") * self.count + F.col("band")
        return flips_df.select(
            step.alias("step"), "flip", (F.col("flip") * lowest_bit).alias("mask_flip")
        )


def nearest_flag_neighbours(
    queries: DataFrame, known: DataFrame, columns: Sequence[str], k: int, flags: int
) -> DataFrame:
    """Add ``neighbours`` to each query: the ``columns`` of its ``k`` nearest rows in ``known``, nearest first.

    The first ``flags`` features must be 0 or 1; any others follow them. The first of ``columns`` is the key of
    ``known`` and breaks ties. If ``known`` is empty, ``neighbours`` is null. Each iteration doubles the number of
    steps covered and processes only the pending queries.
    """
    if not 1 <= flags <= MAX_FLAGS:
        raise ValueError(f"There must be from 1 to {MAX_FLAGS} flags.")
    points = materialize(_packed(as_points(known, "features", columns, k), flags))
    num_points = points.count()
    bands = Bands.for_points(flags, num_points)
    cell = F.pmod(
        F.xxhash64("key"), F.lit(1 + num_points * bands.count // POINTS_PER_CELL)
    )
    index_df = points.withColumn("key", F.explode(bands.keys())).withColumn(
        "cell", cell
    )

    pending_df = materialize(
        _packed(as_targets(queries, "features"), flags).withColumn(
            "radius", F.lit(math.inf)
        )
    )
    max_distance = F.col("radius") + SLACK
    steps, result_dfs = range(bands.count), []
    while True:
        last_step = F.floor(F.least(max_distance, F.lit(steps[-1]))).cast("int")
        flips_df = bands.flips(queries.sparkSession).filter(
            F.col("step").between(steps[0], steps[-1])
        )
        key = bands.keys()[F.col("step") % bands.count].bitwiseXOR(F.col("flip"))
        probes = (
            pending_df.withColumn(
                "step", F.explode(F.sequence(F.lit(steps[0]), last_step))
            )
            .join(F.broadcast(flips_df), "step")
            .select(
                "target", "mask", "mask_flip", "numbers", "radius", key.alias("key")
            )
        )
        new_matches_df = search_cells(
            probes.withColumn("cell", cell), index_df, _find_candidates, k
        )
        matches_df = (
            improve_matches(pending_df, new_matches_df, k)
            if result_dfs
            else merge_matches(new_matches_df, k)
        )
        updated_df = materialize(
            join_by_key(
                pending_df.drop("matches", "radius"), matches_df, "target", "left"
            )
        )
        updated_df = updated_df.fillna({"radius": math.inf})
        is_pending = F.least(max_distance, F.lit(flags)) >= steps.stop
        result_dfs.append(updated_df.filter(~is_pending))
        pending_df = updated_df.filter(is_pending)
        steps = range(steps.stop, 2 * steps.stop)
        if pending_df.isEmpty():
            break
    matched_df = with_answers(
        queries, "features", functools.reduce(DataFrame.union, result_dfs)
    )
    return matched_df.select(
        *queries.columns, F.col("matches.point").alias("neighbours")
    )


def _packed(rows: DataFrame, flags: int) -> DataFrame:
    """Replace ``features`` with a bitmask of the flags (``mask``) and the remaining features (``numbers``)."""
    mask = F.aggregate(
        F.slice("features", 1, flags),
        F.lit(0).cast("long"),
        lambda acc, x: 2 * acc + x.cast("long"),
    )
    numeric_features = F.slice("features", flags + 1, F.size("features"))
    return rows.withColumns({"mask": mask, "numbers": numeric_features}).drop(
        "features"
    )


def _ring_start(keys: np.ndarray, hamming_weights: np.ndarray) -> np.ndarray:
    """Return the lowest possible sort key for each band key and Hamming weight."""
    num_rings = MAX_FLAGS + 1
    return (
        keys.astype(np.int64) * num_rings + np.clip(hamming_weights, 0, num_rings)
    ) * _POSITIONS_PER_RING


def _place(keys: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return sort keys that order masks by band key, then Hamming weight, and keep equal masks together."""
    return _ring_start(keys, np.bitwise_count(masks)) + masks % _POSITIONS_PER_RING


class _Tile:
    """A batch of probes and points, with the points ordered by sort key (``places``) for range lookups.

    ``seeks`` holds the probed masks: each probe's own mask with its step's bits flipped.
    """

    def __init__(self, probes: pa.Table, points: pa.Table):
        self.our_masks, self.their_masks = (
            table["mask"].to_numpy() for table in (probes, points)
        )
        self.our_numbers, self.their_numbers = (
            dense_matrix(table["numbers"]).T for table in (probes, points)
        )
        self.keys = probes["key"].to_numpy()
        flips = probes["mask_flip"].to_numpy()
        self.seeks = self.our_masks ^ flips
        self.flipped = np.bitwise_count(flips)
        self.sought_places = _place(self.keys, self.seeks)
        sort_keys = _place(points["key"].to_numpy(), self.their_masks)
        self.order = np.argsort(sort_keys, kind="stable")
        self.places = sort_keys[self.order]

    def runs(self, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's [start, end) range of sorted points that share its key and may be within its radius."""
        remaining = (
            np.minimum(radius + SLACK, MAX_FLAGS).astype(np.int64) - self.flipped
        )
        hamming_weights = np.bitwise_count(self.seeks)
        low = np.where(
            remaining == 0,
            self.sought_places,
            _ring_start(self.keys, hamming_weights - remaining),
        )
        high = np.where(
            remaining == 0,
            self.sought_places + 1,
            _ring_start(self.keys, hamming_weights + remaining + 1),
        )
        return np.searchsorted(self.places, low), np.searchsorted(self.places, high)

    def measure(self, probes: np.ndarray, first: np.ndarray, count: int) -> Pairs:
        """Compute squared distances from each probe to ``count`` sorted points, starting at its offset in ``first``.

        Yields the probe indices, point index matrix and distance matrix for each chunk of probes.
        """
        for probe_rows in (probes[chunk] for chunk in chunk_slices(len(probes), count)):
            point_rows = self.order[first[probe_rows, None] + np.arange(count)]
            distances = np.bitwise_count(
                self.our_masks[probe_rows, None] ^ self.their_masks[point_rows]
            ).astype(float)
            for probe_values, point_values in zip(
                self.our_numbers, self.their_numbers, strict=True
            ):
                distances += np.square(
                    probe_values[probe_rows, None] - point_values[point_rows]
                )
            yield probe_rows, point_rows, distances

    def narrowed(self, radius: np.ndarray, k: int) -> np.ndarray:
        """Return radii tightened by checking the ``2 * k`` points around each probed mask with many candidates."""
        (start, end), new_radius = self.runs(radius), radius.copy()
        window_start = np.clip(
            np.searchsorted(self.places, self.sought_places) - k, start, end - 2 * k
        )
        for probe_rows, _, distances in self.measure(
            np.flatnonzero(end - start > 8 * k), window_start, 2 * k
        ):
            probe, _ = within_reach(distances, radius[probe_rows], k, 0.0)
            has_k_matches = np.bincount(probe, minlength=len(probe_rows)) >= k
            new_radius[probe_rows[has_k_matches]] = np.partition(
                distances[has_k_matches], k - 1, axis=1
            )[:, k - 1]
        return np.minimum(radius, new_radius)


def _find_candidates(probes: pa.Table, points: pa.Table, k: int) -> Pairs:
    """Yield candidate pairs from each probe's range of points, batching equal-length ranges into one matrix."""
    tile = _Tile(probes, points)
    radius = tile.narrowed(probes["radius"].to_numpy(), k)
    start, end = tile.runs(radius)
    counts = end - start
    for count in np.unique(counts[counts > 0]):
        for probe_rows, point_rows, distances in tile.measure(
            np.flatnonzero(counts == count), start, count
        ):
            probe, point = within_reach(distances, radius[probe_rows], k, 0.0)
            yield probe_rows[probe], point_rows[probe, point], distances[probe, point]
