"""PCA from second moments aggregated in a single pass. The aggregate's size depends only on the vector length."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.operators.batches import Arrays, SparseRows, list_column, sum_batches


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model: the mean vector and the principal axes, stored as columns in descending order of variance."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, vectors: Column, num_features: int, num_components: int
    ) -> "PrincipalAxes":
        """Fit on dense or sparse vectors. Each axis is oriented so that its largest-magnitude entry is positive."""

        def compute_moments(batch: pa.RecordBatch) -> Iterator[Arrays]:
            x = SparseRows.from_arrow(batch[0], num_features)
            yield len(x), np.bincount(x.columns, x.values, num_features), x.gram()

        sums = sum_batches(
            df.withColumn("vector", vectors).select("vector"),
            compute_moments,
            df.rdd.getNumPartitions(),
        )
        if not sums:
            return cls(np.zeros(num_features), np.zeros((num_features, num_components)))
        row_count, feature_sums, gram = sums
        mean = feature_sums / row_count
        axes = np.linalg.eigh(gram / row_count - np.outer(mean, mean)).eigenvectors[
            :, : -num_components - 1 : -1
        ]
        max_abs_indices = np.abs(axes).round(12).argmax(axis=0)
        return cls(
            mean, axes * np.sign(axes[max_abs_indices, np.arange(num_components)])
        )

    def project(self, df: DataFrame, vectors: Column) -> DataFrame:
        """Project the centred vectors onto the principal axes, adding columns ``pc1``, ``pc2``, etc."""

        def project_batch(column: pa.Array) -> pa.Array:
            return list_column(
                SparseRows.from_arrow(column, len(self.mean)) @ self.axes
                - self.mean @ self.axes
            )

        projected_df = df.withColumn(
            "_coordinates", F.arrow_udf(project_batch, "array<double>")(vectors)
        )
        components = (
            F.col("_coordinates")[i].alias(f"pc{i + 1}")
            for i in range(self.axes.shape[1])
        )
        return projected_df.select(*df.columns, *components)
