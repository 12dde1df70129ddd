"""Exact Euclidean nearest neighbours of dense ``features``."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.randomness import uniform
from marlstone.operators.batches import dense_matrix, list_column
from marlstone.operators.joins import join_by_key
from marlstone.operators.search.closest import (
    SLACK,
    as_points,
    as_targets,
    closest,
    dense_shortlist,
    improve_matches,
    match_schema,
    merge_matches,
    search_cells,
    with_matches,
)
from marlstone.workspace import materialize

POINTS_PER_CELL = 1024

# Splits are fitted on a sample of this many points per cell, with a cap on the total number of feature values.
SAMPLES_PER_CELL = 32
MAX_SAMPLED_VALUES = 1 << 23


@dataclass(frozen=True)
class CellIndex:
    """A k-d tree that partitions space into cells with roughly equal point counts.

    Node 1 is the root and node ``n`` has the children ``2n`` and ``2n + 1``. The leaves are the cells. Each
    internal node stores its split ``axis``, its split value (``cut``) and its bounds along that axis.
    """

    levels: int
    axis: np.ndarray
    low: np.ndarray
    cut: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame) -> "CellIndex":
        """Build the tree from a bounded sample. The splits affect only search speed, never the results."""
        num_points, dimensions = points.agg(
            F.count("*"), F.max(F.size("features"))
        ).first()
        if num_points <= POINTS_PER_CELL:
            return cls(0, np.zeros(1, int), *np.zeros((3, 1)))
        num_cells = min(
            num_points / POINTS_PER_CELL,
            MAX_SAMPLED_VALUES / (SAMPLES_PER_CELL * dimensions),
        )
        sample_df = points.filter(
            uniform("cell index", "point") < num_cells * SAMPLES_PER_CELL / num_points
        )
        levels = math.ceil(math.log2(num_cells))
        index = cls(levels, np.zeros(1 << levels, int), *np.zeros((3, 1 << levels)))
        root_bounds = np.tile([-np.inf, np.inf], (dimensions, 1))
        index._divide(
            1,
            dense_matrix(sample_df.select("features").toArrow()["features"]),
            root_bounds,
        )
        return index

    def _divide(self, node: int, sample: np.ndarray, bounds: np.ndarray) -> None:
        if node >= len(self.axis):
            return
        axis = int(sample.var(axis=0).argmax()) if len(sample) else 0
        values, first_indices = np.unique(np.sort(sample[:, axis]), return_index=True)
        if len(values) > 1:
            split_index = 1 + np.abs(first_indices[1:] - len(sample) / 2).argmin()
            split = (values[split_index - 1] + values[split_index]) / 2
        else:
            split = np.clip(0, *bounds[axis])
        self.axis[node], self.cut[node], (self.low[node], self.high[node]) = (
            axis,
            split,
            bounds[axis],
        )
        for side in (0, 1):
            child_bounds = bounds.copy()
            child_bounds[axis, 1 - side] = split
            self._divide(
                2 * node + side,
                sample[(sample[:, axis] >= split) == side],
                child_bounds,
            )

    def home(self) -> Column:
        """Return the ID of the cell that contains a row's ``features``."""

        def find_cell(features: pa.Array) -> pa.Array:
            vectors = dense_matrix(features)
            node = np.ones(len(features), np.int32)
            for _ in range(self.levels):
                node = 2 * node + (
                    vectors[np.arange(len(vectors)), self.axis[node]] >= self.cut[node]
                )
            return pa.array(node)

        return F.arrow_udf(find_cell, "int")("features") if self.levels else F.lit(1)

    def within_radius(self) -> Column:
        """Return all cells whose bounding box is within a row's squared ``radius`` of its ``features``."""

        def find_cells_in_radius(features: pa.Array, radius: pa.Array) -> pa.Array:
            vectors = dense_matrix(features)
            max_distance = np.asarray(radius) * (1 + 1e-12) + SLACK
            row = np.arange(len(vectors))
            node = np.ones(len(vectors), np.int32)
            distance = np.zeros(len(vectors))
            for _ in range(self.levels):
                x = vectors[row, self.axis[node]]
                low = self.low[node]
                split = self.cut[node]
                high = self.high[node]
                other_axes_dist = distance - (x - np.clip(x, low, high)) ** 2
                axis_offsets = np.stack(
                    [x - np.clip(x, low, split), x - np.clip(x, split, high)], axis=1
                )
                child_dist = other_axes_dist[:, None] + axis_offsets**2
                parent, side = np.nonzero(child_dist <= max_distance[row, None])
                row = row[parent]
                node = 2 * node[parent] + side.astype(np.int32)
                distance = child_dist[parent, side]
            return pa.ListArray.from_arrays(
                np.searchsorted(row, np.arange(len(vectors) + 1)), node
            )

        return F.arrow_udf(find_cells_in_radius, "array<int>")("features", "radius")


def nearest_neighbours(
    queries: DataFrame, known: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Add ``neighbours`` to each query: the ``columns`` of its ``k`` nearest rows in ``known``, nearest first.

    The first of ``columns`` is the key of ``known`` and breaks ties. If ``known`` is empty, ``neighbours`` is null.
    Each query searches its own cell to get a search radius, then probes only the other cells within that radius.
    """
    points = materialize(as_points(known, "features", columns, k))
    index = CellIndex.fit(points)
    points = materialize(points.withColumn("cell", index.home()))
    targets = materialize(
        as_targets(queries, "features").withColumn("cell", index.home())
    )
    matches = merge_matches(
        search_cells(
            targets.withColumn("radius", F.lit(math.inf)), points, dense_shortlist, k
        ),
        k,
    )
    if index.levels:
        initial_df = join_by_key(targets, matches, "target", "left").fillna(
            {"radius": math.inf}
        )
        initial_df = materialize(
            initial_df.withColumn(
                "further", F.array_remove(index.within_radius(), F.col("cell"))
            )
        )
        probes = initial_df.select(
            "target", "features", "radius", F.explode("further").alias("cell")
        )
        matches = improve_matches(
            initial_df, search_cells(probes, points, dense_shortlist, k), k
        )
    matched_df = with_matches(queries, "features", targets, matches)
    return matched_df.select(
        *queries.columns, F.col("matches.point").alias("neighbours")
    )


def find_nearest_to_vectors(
    known: DataFrame, columns: Sequence[str], vectors: np.ndarray, k: int
) -> DataFrame:
    """Find the ``k`` nearest rows in ``known`` for a small set of vectors, in a single brute-force scan.

    Returns one row per ``target`` (the vector's index) with its ``matches``. The first of ``columns`` breaks ties.
    """
    points = known.select("features", F.struct(*columns).alias("point"))
    probes = pa.table(
        {
            "target": np.arange(len(vectors)),
            "features": list_column(vectors),
            "radius": np.full(len(vectors), math.inf),
        }
    )
    find_matches = closest(dense_shortlist, k)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_matches(probes, pa.Table.from_batches([batch])).to_batches()

    return merge_matches(points.mapInArrow(search_batches, match_schema(points)), k)
