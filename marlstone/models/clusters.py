"""Per-class k-means clustering. Each pass over the data updates the centroids of all classes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlstone.functions.arrays import vector_sum
from marlstone.functions.randomness import uniform
from marlstone.models.blocks import Block, Blocks
from marlstone.operators.batches import dense_matrix
from marlstone.operators.joins import lookup_join
from marlstone.workspace import materialize


def _find_nearest_centroids(
    vectors: np.ndarray, labels: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centroid within its class and the squared distance. Unused centroids are infinite."""
    distances = np.stack(
        [
            np.square(vectors - slot[labels]).sum(axis=1)
            for slot in centroids.swapaxes(0, 1)
        ]
    )
    return distances.argmin(axis=0), distances.min(axis=0)


def _assign_clusters(centroids: np.ndarray) -> Column:
    def assign(features: pa.Array, labels: pa.Array) -> pa.Array:
        nearest = _find_nearest_centroids(
            dense_matrix(features), np.asarray(labels), centroids
        )
        return pa.StructArray.from_arrays(nearest, ["slot", "distance"])

    return F.arrow_udf(assign, "slot bigint, distance double")("features", "label")


def _seed_next_centroids(df: DataFrame, key: str, centroids: np.ndarray) -> np.ndarray:
    """Seed each class's first unused centroid with a row sampled in proportion to its squared distance (k-means++).

    A class is skipped if all of its rows already coincide with centroids.
    """
    distance = F.least(F.col("nearest.distance"), F.lit(1e100))
    sampling_key = (
        -F.log1p(
            -uniform("k-means seed", key, F.lit(int(np.isfinite(centroids).sum())))
        )
        / distance
    )
    candidates = df.withColumn("nearest", _assign_clusters(centroids)).filter(
        distance > 1e-20
    )
    seeded = centroids.copy()
    for label, vector in (
        candidates.groupBy("label")
        .agg(F.min_by("features", F.struct(sampling_key, key)))
        .collect()
    ):
        seeded[label, np.flatnonzero(np.isinf(centroids[label, :, 0]))[:1]] = vector
    return seeded


def _update_centroids(blocks: Blocks, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its rows. Centroids of empty clusters are marked unused."""
    n_classes, k, n_features = centroids.shape

    def compute_partial_sums(block: Block) -> list[np.ndarray]:
        x = block.features
        cluster_ids = (
            block["label"] * k
            + _find_nearest_centroids(x.dense(), block["label"], centroids)[0]
        )
        totals = np.bincount(
            cluster_ids[x.entry_rows] * n_features + x.columns, x.values, centroids.size
        )
        return [
            np.bincount(cluster_ids, minlength=n_classes * k).reshape(n_classes, k, 1),
            totals.reshape(centroids.shape),
        ]

    sizes, totals = blocks.total(compute_partial_sums)
    return np.where(sizes > 0, totals / np.maximum(sizes, 1), np.inf)


def cluster_within_classes(
    df: DataFrame,
    key: str,
    n_features: int,
    n_classes: int,
    k: int,
    max_iterations: int,
) -> DataFrame:
    """Add ``cluster_no`` (from 1 by descending size), ``cluster_size`` and ``centroid`` to a materialized DataFrame.

    The input must have dense ``features`` and a ``label``. A class gets fewer than ``k`` clusters only if it has fewer
    distinct vectors. Iteration stops early once cluster assignments no longer change.
    """
    blocks = Blocks.pack(df, [key], n_features, ["label"])
    centroids = np.full((n_classes, k, n_features), np.inf)
    for _ in range(k):
        centroids = _seed_next_centroids(df, key, centroids)
    for _ in range(max_iterations if blocks.entries else 0):
        new_centroids = _update_centroids(blocks, centroids)
        n_reseeds = (np.isinf(new_centroids) & np.isfinite(centroids)).sum(axis=1).max()
        for _ in range(n_reseeds):
            new_centroids = _seed_next_centroids(df, key, new_centroids)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids

    assigned = materialize(df.withColumn("slot", _assign_clusters(centroids)["slot"]))
    clusters = assigned.groupBy("label", "slot").agg(
        F.count("*").alias("cluster_size"),
        F.min(key).alias("first_key"),
        vector_sum("features", n_features).alias("sums"),
    )
    size_window = Window.partitionBy("label").orderBy(
        F.desc("cluster_size"), "first_key"
    )
    clusters = clusters.select(
        "label",
        "slot",
        F.row_number().over(size_window).alias("cluster_no"),
        "cluster_size",
        F.transform("sums", lambda total: total / F.col("cluster_size")).alias(
            "centroid"
        ),
    )
    return lookup_join(
        assigned, materialize(clusters), ["label", "slot"], "inner"
    ).drop("slot")
