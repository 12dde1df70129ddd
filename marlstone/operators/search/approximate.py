"""Approximate nearest neighbours of every row, for dense vectors with too many dimensions to prune exactly."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal
from marlstone.functions.randomness import random_key
from marlstone.operators.batches import (
    Arrays,
    chunk_slices,
    dense_matrix,
    list_column,
    sum_batches,
)
from marlstone.operators.search.closest import (
    Pairs,
    as_points,
    as_targets,
    dense_shortlist,
    merge_matches,
    search_cells,
    with_matches,
)
from marlstone.operators.search.dense import find_nearest_to_vectors
from marlstone.workspace import materialize

# The cell count scales with the square root of the row count. The cap keeps the centroids small enough to broadcast.
CELLS_PER_SQRT_ROWS = 4
MAX_CELLS = 1 << 17
KMEANS_ITERATIONS = 4

# Neighbouring cells are grouped into regions, so a row is shuffled once per probed region rather than once per cell.
MAX_REGIONS = 400

# The number of sampled rows whose exact neighbours are used to estimate how many cells to probe.
RECALL_SAMPLE_SIZE = 256


def _find_nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, num_nearest: int
) -> np.ndarray:
    nearest = np.empty((len(vectors), num_nearest), np.int32)
    squared_norms = np.square(centroids).sum(axis=1)
    for chunk in chunk_slices(len(vectors), len(centroids)):
        distances = squared_norms - 2 * vectors[chunk] @ centroids.T
        top_cells = np.argpartition(distances, num_nearest - 1, axis=1)[:, :num_nearest]
        order = np.lexsort(
            (top_cells, np.take_along_axis(distances, top_cells, axis=1))
        )
        nearest[chunk] = np.take_along_axis(top_cells, order, axis=1)
    return nearest


def _compute_centroids(df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration over all rows and return the updated centroids, dropping empty cells."""

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[Arrays]:
        vectors = dense_matrix(batch["features"])
        sums = np.zeros(centroids.shape)
        cell_ids = _find_nearest_cells(vectors, centroids, 1)[:, 0]
        np.add.at(sums, cell_ids, vectors)
        yield np.bincount(cell_ids, minlength=len(centroids)), sums

    counts, sums = sum_batches(
        df.select("features"), compute_partial_sums, df.rdd.getNumPartitions()
    )
    # Round to float32 to suppress floating-point differences caused by summation order.
    return (
        (sums[counts > 0] / counts[counts > 0, None])
        .astype(np.float32)
        .astype(np.float64)
    )


def _assign_regions(centroids: np.ndarray) -> np.ndarray:
    """Assign each cell to a region by running k-means on the cell centroids."""
    if len(centroids) <= MAX_REGIONS:
        return np.arange(len(centroids))
    region_centres = np.random.default_rng(0).permutation(centroids)[:MAX_REGIONS]
    for _ in range(KMEANS_ITERATIONS):
        region_ids = _find_nearest_cells(centroids, region_centres, 1)[:, 0]
        sums = np.zeros(region_centres.shape)
        np.add.at(sums, region_ids, centroids)
        counts = np.bincount(region_ids, minlength=len(region_centres))
        region_centres = sums[counts > 0] / counts[counts > 0, None]
    return _find_nearest_cells(centroids, region_centres, 1)[:, 0]


def _find_region_candidates(probes: pa.Table, points: pa.Table, k: int) -> Pairs:
    """Yield candidate pairs by comparing each probe with the points whose ``home`` cell is in its ``cells``."""
    probe_ids = pc.list_parent_indices(probes["cells"]).to_numpy()
    cell_ids = pc.list_flatten(probes["cells"]).to_numpy()
    probes = probes.combine_chunks()
    point_cells = points["home"].to_numpy()
    candidates = []
    for cell in np.intersect1d(cell_ids, point_cells):
        probe_rows, point_rows = probe_ids[cell_ids == cell], np.flatnonzero(
            point_cells == cell
        )
        pairs = dense_shortlist(probes.take(probe_rows), points.take(point_rows), k)
        candidates += (
            (probe_rows[probe], point_rows[point], distance)
            for probe, point, distance in pairs
        )
    if candidates:
        probe, point, distance = map(np.concatenate, zip(*candidates))
        order = np.argsort(probe * len(points) + point)
        yield probe[order], point[order], distance[order]


def _estimate_cells_to_probe(
    df: DataFrame,
    key: str,
    sample: np.ndarray,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return the number of cells the sampled vectors must probe to reach the target ``recall``."""
    exact_df = find_nearest_to_vectors(df, [key, "features"], sample, k + 1)
    matches = exact_df.select(
        "target", F.explode(F.slice("matches.point.features", 2, k)).alias("features")
    ).toArrow()
    if not len(matches):
        return 1
    match_cells = _find_nearest_cells(dense_matrix(matches["features"]), centroids, 1)[
        :, 0
    ]
    cell_ranks = np.argsort(
        _find_nearest_cells(sample, centroids, len(centroids)), axis=1
    )
    return 1 + int(
        np.quantile(
            cell_ranks[matches["target"].to_numpy(), match_cells],
            recall,
            method="higher",
        )
    )


def find_approximate_neighbours(
    df: DataFrame, key: str, k: int, recall: float = 0.93
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per row: ``neighbour``, its rank (``place``) and exact ``distance``.

    Centroids are initialized from random rows and trained with k-means. Each row is indexed in the cell of its
    nearest centroid and probes its nearest few cells. The number of cells to probe is calibrated on a sample,
    so the search achieves roughly the target ``recall`` regardless of how the vectors are distributed.
    """
    df = materialize(df.select(key, "features"))
    row_count = df.count()
    num_cells = min(
        max(1, min(CELLS_PER_SQRT_ROWS * math.isqrt(row_count), row_count // k)),
        MAX_CELLS,
    )
    sample = (
        df.orderBy(random_key("pivots", key), key)
        .limit(num_cells + RECALL_SAMPLE_SIZE)
        .toArrow()["features"]
    )
    sample = dense_matrix(sample) if len(sample) else np.zeros((1, 1))
    centroids = np.unique(sample[:num_cells], axis=0)
    for _ in range(KMEANS_ITERATIONS if row_count else 0):
        centroids = _compute_centroids(df, centroids)
    cells_to_probe = _estimate_cells_to_probe(
        df, key, sample[-RECALL_SAMPLE_SIZE:], centroids, k, recall
    )

    def get_nearest_cells(num_nearest: int) -> Column:
        def find_cells(features: pa.Array) -> pa.Array:
            return list_column(
                _find_nearest_cells(dense_matrix(features), centroids, num_nearest)
            )

        return F.arrow_udf(find_cells, "array<int>")("features")

    # Search for k + 1 neighbours because each row also matches itself.
    points = materialize(
        as_points(df, "features", [key], k + 1).withColumn(
            "home", get_nearest_cells(1)[0]
        )
    )
    targets = materialize(
        as_targets(df, "features").withColumn(
            "cells", get_nearest_cells(cells_to_probe)
        )
    )
    regions = array_literal(_assign_regions(centroids).tolist(), "array<int>")
    probed_region = F.explode(
        F.array_distinct(F.transform("cells", lambda cell: regions[cell]))
    ).alias("cell")
    probes = targets.select(
        "target", "features", F.lit(math.inf).alias("radius"), "cells", probed_region
    )
    probes = probes.withColumn(
        "cells", F.filter("cells", lambda cell: regions[cell] == F.col("cell"))
    )
    points = points.withColumn("cell", regions[F.col("home")])
    matches_df = merge_matches(
        search_cells(probes, points, _find_region_candidates, k + 1, decimals=None),
        k + 1,
    )

    def to_neighbour(match: Column) -> Column:
        return F.struct(
            F.sqrt(match["squared_distance"]).alias("distance"),
            match["point"][key].alias("neighbour"),
        )

    neighbours = F.transform(
        F.filter("matches", lambda match: match["point"][key] != F.col(key)),
        to_neighbour,
    )
    return (
        with_matches(df, "features", targets, matches_df)
        .select(key, F.posexplode(F.slice(F.sort_array(neighbours), 1, k)))
        .select(key, (F.col("pos") + 1).alias("place"), "col.neighbour", "col.distance")
    )
