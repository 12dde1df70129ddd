from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marlstone import workspace
from marlstone.operators import batches, cleaning, joins, profiling
from marlstone.operators.batches import SparseRows, sum_batches
from marlstone.operators.binning import Measure, histogram, value_bins
from marlstone.operators.encoding import OneHot
from marlstone.operators.ordering import with_row_number, with_running_totals
from marlstone.plans.ratings.summaries import title_raters_approximate
from marlstone.workspace import create_literal_df
from tests import brute_force


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id") % 40)
    return spark.range(0, 900, 1, 4).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_uses_salting_above_broadcast_threshold(
    spark, skewed, how, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    lookup_df = create_literal_df(
        spark,
        [(key, str(key)) for key in (0, 0, *range(1, 30))],
        "key bigint, name string",
    )
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how)
    joined_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert joined_df.columns == expected_df.columns
    assert sorted(joined_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_salted_join_splits_all_hot_keys_when_they_outnumber_salt_slots(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "SALT_SLOTS", 4)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    df = spark.range(6000).selectExpr("id", "id % 30 as key")
    joined_df = joins.salted_join(
        df, spark.range(30).selectExpr("int(id) as key"), ["key"], "inner"
    )
    result = joined_df.selectExpr(
        "id", "key", "spark_partition_id() as task"
    ).toPandas()
    assert (
        sorted(result.id) == list(range(6000))
        and result.groupby("key").task.nunique().min() > 3
    )


def test_salted_join_evaluates_expensive_input_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    df = spark.range(100).mapInArrow(count_rows, "id bigint")
    assert (
        joins.lookup_join(
            df, spark.range(10), ["id"], "inner", costly_rows=True
        ).count()
        == 10
    )
    assert row_count.value == 100


def test_broadcast_size_estimate_includes_nested_values(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    nested_schema = "id int, parts array<struct<text: string>>"
    assert joins.fits_broadcast(
        create_literal_df(spark, [(1, [("x",)]), (2, None)], nested_schema)
    )
    assert not joins.fits_broadcast(
        create_literal_df(spark, [(1, [("x" * 6000,)] * 2)], nested_schema)
    )


def test_skewed_cell_pairs_are_compared_once_in_bounded_tiles(skewed, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 40)
    df = skewed.dropna().withColumnRenamed("key", "cell")

    def count_tile_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"left": [len(left)], "right": [len(right)]})

    tiles = joins.compare_in_tiles(
        df, df, count_tile_rows, "left bigint, right bigint"
    ).toPandas()
    assert (tiles.left * tiles.right).sum() == (
        df.toPandas().cell.value_counts() ** 2
    ).sum()
    assert tiles.max(axis=None) < 80


def test_join_suffixes_only_overlapping_columns(spark):
    left_df = create_literal_df(
        spark, [(1, 2, 3), (4, 5, 6)], "id int, both int, ours int"
    )
    joined_df = joins.join_with_suffixes(
        left_df,
        create_literal_df(spark, [(1, 9)], "id int, both int"),
        ["id"],
        ("_l", "_r"),
    )
    assert joined_df.columns == ["id", "both_l", "ours", "both_r"]
    assert sorted(joined_df.collect()) == [(1, 2, 3, 9), (4, 5, 6, None)]


def test_row_numbers_are_consecutive_across_range_partitions(skewed, many_partitions):
    result = with_row_number(
        skewed.dropna(), [F.desc("key"), "id"], "place", size="rows"
    ).toPandas()
    assert list(
        result.sort_values(["key", "id"], ascending=[False, True]).place
    ) == list(range(1, len(result) + 1))
    assert set(result.rows) == {len(result)}


def test_running_totals_accumulate_across_range_partitions(skewed, many_partitions):
    df = skewed.dropna().withColumn("n", F.col("id") % 7)
    result = (
        with_running_totals(df, ["key"], ["id"], ["n"]).toPandas().sort_values("id")
    )
    assert list(result.running_n) == list(result.groupby("key").n.cumsum())
    assert list(result.total_n) == list(result.groupby("key").n.transform("sum"))


def test_statistics_and_bins_match_pandas(spark, many_partitions):
    values = pd.Series(np.random.default_rng(0).lognormal(size=501).round(1))
    df = create_literal_df(spark, zip([*values, None]), "x double")
    stats = profiling.describe_numeric_columns(df, ["x"]).first()
    np.testing.assert_allclose(stats[1:], [*values.describe(), values.mode().min()])

    measures = [Measure("x", F.col("x"), 7)]
    left_closed = histogram(df, measures, "n").orderBy("bin").toPandas()
    right_closed = value_bins(df, measures, "n").orderBy("bin").toPandas()
    assert list(left_closed.n) == list(np.histogram(values, 7)[0])
    assert list(right_closed.n) == list(values.value_counts(bins=7, sort=False))


def test_computes_imputation_values(spark):
    df = create_literal_df(
        spark,
        zip([1, 2, 3, 10], ["b", "a", None, None], [None] * 4),
        "x int, s string, e int",
    )
    assert cleaning.compute_medians(df, ["x", "e"]) == {"x": 2.5, "e": None}
    assert cleaning.means(df, ["x", "e"]) == {"x": 4.0, "e": None}
    assert cleaning.compute_modes(df, ["s", "e"]) == {"s": "a", "e": None}


def test_one_hot_encodes_unseen_category_as_all_zeros(spark):
    encoder = OneHot.fit(
        create_literal_df(spark, zip(["b", "B", "a", None]), "c string"),
        ["c"],
        drop_first=True,
    )
    scoring_df = create_literal_df(spark, zip(["b", "B", "new", None]), "c string")
    assert encoder.names == ["c_a", "c_b"]
    result_df = scoring_df.select(
        encoder.indicators(),
        encoder.active_names(),
        encoder.sparse_indicators(first_term_id=5),
    )
    assert (
        result_df.collect() == [([0, 1], ["c_b"], [(6, 1.0)])] + [([0, 0], [], [])] * 3
    )


@pytest.mark.parametrize("density", [0.0, 0.02, 0.9])
def test_sparse_arithmetic_matches_dense(density):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 200)) * (rng.random((60, 200)) < density)
    other = rng.normal(size=(200, 3))
    matrix[5], matrix[7] = 0, density
    sparse = SparseRows.from_dense(matrix)
    np.testing.assert_allclose(sparse @ other, matrix @ other, atol=1e-12)
    np.testing.assert_allclose(sparse.gram(), matrix.T @ matrix, atol=1e-12)
    np.testing.assert_array_equal(sparse.transposed.dense(), matrix.T)
    np.testing.assert_array_equal(
        sparse[np.array([7, 5, 0])].dense(), matrix[[7, 5, 0]]
    )


def test_tree_aggregation_merges_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 3)
    df = spark.range(0, 100, 1, 11).where("id >= 20")
    sums = sum_batches(
        df, lambda batch: [[batch["id"].to_numpy().sum(), len(batch)]], 11
    )
    assert sums == [sum(range(20, 100)), 80]


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 3 levels"):
        workspace.collect_bounded(spark.range(4), 3, "levels")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_approximate_quartiles_are_within_rank_error(spark):
    df = spark.range(0, 60_000, 1, 6).select(
        F.when(F.col("id") % 9 > 0, F.hash("id") % 5000).alias("x")
    )
    values = df.dropna().toPandas().x
    result = profiling.approximate_quartiles(df, ["x"]).first()
    assert (result.present, result.lowest, result.highest) == (
        len(values),
        values.min(),
        values.max(),
    )
    for name, quantile in profiling.QUARTILES.items():
        assert result[name] in set(values)
        assert (values < result[name]).mean() <= quantile + 0.001 and (
            values <= result[name]
        ).mean() >= quantile - 0.001


def test_approximate_rater_counts_are_within_tolerance(spark, data_dir):
    ratings = (
        brute_force.read(data_dir, "ratings")
        .dropna(subset="rating")
        .merge(brute_force.read(data_dir, "titles"))
    )
    result = (
        title_raters_approximate(spark, data_dir)
        .toPandas()
        .set_index("title")
        .sort_index()
    )
    users_by_title = ratings.groupby("title").user_id
    assert (
        result.rating_count.equals(users_by_title.size())
        and result.raters.between(1, result.rating_count).all()
    )
    assert (
        (result.raters - users_by_title.nunique()).abs()
        <= np.maximum(0.03 * users_by_title.nunique(), 1)
    ).all()
