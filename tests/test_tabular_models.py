"""Tests for the model jobs on the faults, products and deliveries tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marlstone.plans.deliveries.lateness import delivery_network_training
from marlstone.plans.products import plugs
from marlstone.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.odd_rows import make_edge_case_tables


@pytest.mark.parametrize("is_odd", [False, True])
def test_plug_knn_matches_brute_force(spark, data_dir, make_tables, is_odd):
    folder = (
        make_tables(products=make_edge_case_tables()["products"])
        if is_odd
        else data_dir
    )
    inliers = brute_force.read(folder, "products").query("not list_price > 3e6")
    rows = (
        plugs.plug_neighbour_detection(spark, folder)
        .toPandas()
        .merge(inliers, how="outer")
    )
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    np.testing.assert_allclose(
        rows.price, rows.list_price.fillna(train.list_price.mean())
    )
    assert (
        len(train) + len(test) == len(inliers)
        and train.neighbours.isna().all()
        and train.predicted.isna().all()
    )
    for row in test.itertuples():
        indices = brute_force.nearest(
            [row.weight, row.price],
            train[["weight", "price"]].values,
            train.product_id,
            5,
        )
        nearest = train.iloc[indices]
        assert (list(row.neighbours), row.predicted) == (
            list(nearest.product_id),
            nearest.target_label.mean() > 0.5,
        )


def test_plug_decision_tree(spark, data_dir, tmp_path):
    rows = plugs.plug_tree_detection(spark, data_dir, str(tmp_path)).toPandas()
    train = rows[rows.split == "train"]
    candidates = brute_force.read_report(tmp_path, "candidates")
    assert (train.predicted == train.target_label).groupby(
        train.target_label
    ).mean().mean() > 0.62
    assert len(candidates) == 245
    assert candidates.merge(rows[:1]).mean_accuracy.item() == pytest.approx(
        candidates.mean_accuracy.max()
    )
    weight = 1 / train.groupby("target_label").split.transform("size")
    leaves = pd.DataFrame(
        {"plugs": weight * train.target_label, "weight": weight}
    ).groupby(train.probability)
    np.testing.assert_allclose(
        leaves.plugs.sum() / leaves.weight.sum(), leaves.size().index, atol=1e-9
    )
    assert leaves.size().min() >= rows.min_leaf[0]
    test = rows[rows.split == "test"]
    confusion = brute_force.read_report(tmp_path, "confusion_matrix").query("cases > 0")
    case_counts = confusion.set_index(["actual_class", "predicted_class"]).cases
    assert (
        case_counts.to_dict()
        == test.value_counts(["target_label", "predicted"]).to_dict()
    )
    assert (
        brute_force.read_report(tmp_path, "accuracy").accuracy.item()
        == (test.predicted == test.target_label).mean()
    )


def test_plug_models_generalize_on_large_sample(spark, large_dir):
    tree_preds = (
        plugs.plug_tree_detection(spark, large_dir).where("split = 'test'").toPandas()
    )
    assert (tree_preds.predicted == tree_preds.target_label).groupby(
        tree_preds.target_label
    ).mean().mean() > 0.62
    network_preds = (
        plugs.plug_network_detection(spark, large_dir)
        .where("split = 'test'")
        .toPandas()
    )
    assert (
        brute_force.roc_area(network_preds.target_label, network_preds.probability)
        > 0.78
    )


def test_plug_neural_network(spark, data_dir, tmp_path):
    rows = plugs.plug_network_detection(spark, data_dir, str(tmp_path)).toPandas()
    train = rows[rows.split == "train"]
    assert (
        rows.product_id.is_unique
        and brute_force.roc_area(train.target_label, train.probability) > 0.78
    )
    counts = (
        brute_force.read_report(tmp_path, "class_counts")
        .set_index(["stage", "target_label"])
        .products
    )
    assert set(counts["after upsampling"]) == {(train.target_label == 0).sum()}
    assert sorted(brute_force.read_report(tmp_path, "passes").epoch) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "job", [plugs.plug_tree_detection, plugs.plug_network_detection]
)
def test_holdout_labels_do_not_leak_into_training(spark, make_tables, tmp_path, job):
    folder = make_tables(products=make_edge_case_tables()["products"])
    baseline = job(spark, folder).drop("target_label")
    flipped = F.when(F.col("split") == "train", F.col("target_label")).otherwise(
        1 - F.col("target_label")
    )
    products = (
        read_table(spark, folder, "products")
        .join(baseline, "product_id")
        .withColumn("target_label", flipped)
    )
    products.write.parquet(f"{tmp_path}/products.parquet")
    assert_same_rows(
        job(spark, str(tmp_path)).drop("target_label").toArrow(), baseline.toArrow()
    )


def test_delivery_learning_curve(spark, data_dir):
    labels = (
        brute_force.read(data_dir, "deliveries")
        .dropna()
        .sort_values("delivery_id")
        .late.to_numpy()
    )
    train, validation = np.split(labels, [4 * len(labels) // 5])
    curve = delivery_network_training(spark, data_dir).toPandas().set_index("epoch")
    assert list(curve.index) == list(range(1, 51))
    assert (curve.train_rows == len(train)).all() and (
        curve.validation_rows == len(validation)
    ).all()
    assert curve.train_loss[50] < curve.train_loss[1]
    assert (
        curve.validation_loss[50]
        < -np.log(np.where(validation == 1, train.mean(), 1 - train.mean())).mean()
    )
