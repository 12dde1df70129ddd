import math

import numpy as np
import pandas as pd
import pytest

from marlstone.operators import sampling
from marlstone.plans.products import catalogue
from marlstone.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("count", [0, 1, 6, 11, 103])
def test_train_validation_test_split_sizes_are_exact(spark, count):
    sizes = (
        sampling.train_validation_test_split(spark.range(count), "id")
        .toPandas()
        .split.value_counts()
    )
    holdout_size = math.ceil(count / 5)
    expected = {
        "train": count - holdout_size,
        "validation": holdout_size // 2,
        "test": math.ceil(holdout_size / 2),
    }
    assert {name: sizes.get(name, 0) for name in expected} == expected


def test_product_split(spark, data_dir):
    result = (
        catalogue.product_three_way_split(spark, data_dir)
        .toPandas()
        .sort_values("product_id")
    )
    labels_by_split = result.groupby("split").target_label
    assert labels_by_split.size().to_dict() == {
        "train": 1760,
        "validation": 220,
        "test": 220,
    }
    assert (result.split_size == labels_by_split.transform("size")).all()
    assert (result.split_plugs == labels_by_split.transform("sum")).all()
    assert (
        abs(np.corrcoef(result.split == "train", np.arange(len(result)))[0, 1]) < 0.08
    )


def test_upsampling_balances_classes(spark, data_dir):
    ids_by_label = (
        brute_force.read(data_dir, "products")
        .groupby("target_label")
        .product_id.apply(sorted)
    )
    result = catalogue.product_upsampling(spark, data_dir).toPandas()
    assert sorted(result.row_no) == list(range(1, 2 * len(ids_by_label[0]) + 1))
    assert sorted(result.product_id[result.target_label == 0]) == ids_by_label[0]
    sample_counts = result.product_id[result.target_label == 1].value_counts()
    assert (
        set(sample_counts.index) <= set(ids_by_label[1])
        and 0.5 < sample_counts.var() / sample_counts.mean() < 1.6
    )
    assert abs(np.corrcoef(result.row_no, result.target_label)[0, 1]) < 0.06


@pytest.mark.parametrize("label", [0, 1])
def test_upsampling_returns_no_rows_for_single_class(spark, make_tables, label):
    input_dir = make_tables(products=[{"product_id": "a", "target_label": label}])
    assert catalogue.product_upsampling(spark, input_dir).isEmpty()


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("products", catalogue.product_three_way_split),
        ("products", catalogue.product_upsampling),
    ],
)
def test_sampling_is_independent_of_input_partitioning(
    spark, tiny_dir, tmp_path, table, job
):
    read_table(spark, tiny_dir, table).repartition(13).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    assert_same_rows(
        job(spark, str(tmp_path)).toArrow(), job(spark, tiny_dir).toArrow()
    )
