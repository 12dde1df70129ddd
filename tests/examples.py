"""A small synthetic dataset and helpers to convert it to the estimators' input formats."""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import to_sparse
from marlstone.workspace import create_literal_df, materialize

random = np.random.default_rng(0)
X = random.normal(size=(240, 6)) * (random.random((240, 6)) < 0.6)
X[:4] = 0
CLASS_LABELS = (
    (X[:, 0] > 0.5) + (X[:, 1] * X[:, 2] < 0).astype(int) + (random.random(240) < 0.1)
) % 3
REGRESSION_TARGETS = X[:, 0] * X[:, 3] + random.normal(size=240)
FOLD_IDS = np.arange(240) % 3


def table(spark, labels: np.ndarray, features: np.ndarray = X) -> DataFrame:
    rows = zip(itertools.count(), features, labels, itertools.cycle(range(3)))
    label_type = "double" if labels.dtype == float else "int"
    return create_literal_df(
        spark, rows, f"id bigint, features array<double>, label {label_type}, fold int"
    )


def with_sparse_features(frame: DataFrame) -> DataFrame:
    return materialize(
        frame.withColumn("features", to_sparse(F.col("features"))).coalesce(2)
    )


def collect_sorted_by_id(frame: DataFrame, column: str) -> np.ndarray:
    return np.array(
        [value for _, value in sorted(frame.select("id", column).collect())]
    )
