"""Tests for item correlations when the number of item pairs exceeds the per-task limit."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marlstone.operators import item_correlation
from marlstone.workspace import create_literal_df


def test_partitioning_limits_seeds_per_task_and_preserves_co_ratings(
    spark, monkeypatch
):
    partition = item_correlation._dealt_by_seed
    captured_dfs = []
    monkeypatch.setattr(item_correlation, "PAIRS_PER_TASK", 60)
    monkeypatch.setattr(item_correlation, "CO_RATINGS_PER_TASK", 1500)
    monkeypatch.setattr(
        item_correlation,
        "_dealt_by_seed",
        lambda users: captured_dfs.append(partition(users)) or captured_dfs[0],
    )
    rng = np.random.default_rng(0)
    matrix = pd.DataFrame(rng.integers(1, 6, (80, 24))).where(
        rng.random((80, 24)) < 0.6
    )
    rows = (
        (user, item, value, True, item < 20)
        for (user, item), value in matrix.stack().items()
    )
    ratings_df = create_literal_df(
        spark,
        rows,
        "user long, item long, value double, is_seed boolean, is_candidate boolean",
    )
    result = (
        item_correlation.item_correlations(ratings_df)
        .toPandas()
        .pivot(index="seed", columns="item")
    )
    is_rated = matrix.notna().astype(int)
    np.testing.assert_allclose(
        result.correlation, matrix.corr().iloc[:, :20], atol=1e-9
    )
    np.testing.assert_array_equal(
        result.shared_users, (is_rated.T @ is_rated).iloc[:, :20]
    )
    seeds = (
        captured_dfs[0]
        .select(F.spark_partition_id().alias("task"), F.explode("seeds.item"))
        .toPandas()
    )
    assert seeds.groupby("task").col.nunique().max() <= 8
