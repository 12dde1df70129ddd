"""Predict whether a food order will be late from weather, rush hour, distance and address type."""

import itertools
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.models.mllib import TrainingFrame
from marlstone.models.networks import EPOCH_SCHEMA, Network
from marlstone.operators.cleaning import drop_null_rows
from marlstone.operators.encoding import Scaler
from marlstone.operators.joins import with_group_totals
from marlstone.operators.metrics import accuracy_score
from marlstone.operators.reshaping import union_tables
from marlstone.operators.sampling import in_split, ordered_split
from marlstone.operators.search.dense import nearest_neighbours
from marlstone.operators.voting import majority
from marlstone.sources.tables import read_table
from marlstone.workspace import create_literal_df, materialize

FEATURES = ("bad_weather", "is_rush_hour", "km_distance", "urban_address")

# Hard-coded examples, with values in FEATURES order, scored alongside the open orders as a sanity check.
EXAMPLE_ORDERS = ((0, 0, 2.1, 1), (0, 1, 5, 0), (1, 1, 3.1, 1))

NETWORK = Network(hidden=(10, 10), classes=2, steps=4)


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders, dropping rows with null features. ``late`` is null for open orders."""
    orders = drop_null_rows(read_table(spark, data_dir, "deliveries"), FEATURES)
    return orders.select("delivery_id", *FEATURES, F.col("late").cast("int"))


def _filter_completed_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("late").isNotNull())


def _assemble_features(orders: DataFrame) -> DataFrame:
    return orders.withColumn("features", F.array(*FEATURES)).drop(*FEATURES)


def delivery_lateness_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify completed orders by 1-NN, training on the first 85%, and compare train and test accuracy.

    A training order can be its own nearest neighbour, so the gap between the two accuracies exposes overfitting.
    """
    orders = _assemble_features(
        ordered_split(
            _filter_completed_orders(_read_orders(spark, data_dir)),
            "delivery_id",
            Fraction(85, 100),
            "test",
        )
    )
    neighbours = nearest_neighbours(
        orders, orders.filter(in_split("train")), ["delivery_id", "late"], k=1
    )
    nearest = F.inline("neighbours").alias("neighbour_id", "predicted")
    predictions = neighbours.select("delivery_id", "split", "late", nearest)
    return with_group_totals(
        materialize(predictions), ["split"], split_accuracy=accuracy_score("late")
    )


def delivery_open_order_prediction(
    spark: SparkSession,
    data_dir: str,
    k: int = 2,
    examples: Sequence[Sequence[float]] = EXAMPLE_ORDERS,
) -> DataFrame:
    """Predict lateness for open orders and ``examples`` by majority vote of the ``k`` nearest completed orders."""
    orders = _assemble_features(_read_orders(spark, data_dir))
    queries_by_origin = {
        "table": orders.filter(F.col("late").isNull()).select(
            F.col("delivery_id").alias("query_id"), "features"
        ),
        "inline": create_literal_df(
            spark,
            enumerate(examples, start=1),
            "query_id bigint, features array<double>",
        ),
    }
    return (
        nearest_neighbours(
            union_tables(queries_by_origin, "origin"),
            _filter_completed_orders(orders),
            ["delivery_id", "late"],
            k,
        )
        .filter(F.col("neighbours").isNotNull())
        .withColumn("predicted", majority(F.col("neighbours.late")))
        .select(
            "origin",
            "query_id",
            F.col("neighbours.delivery_id").alias("neighbours"),
            "predicted",
        )
    )


def delivery_network_training(
    spark: SparkSession, data_dir: str, epochs: int = 50
) -> DataFrame:
    """Train a small neural network on the first 80% of completed orders and return its learning curve."""
    orders = ordered_split(
        _filter_completed_orders(_read_orders(spark, data_dir)),
        "delivery_id",
        Fraction(4, 5),
        "validation",
    )
    scaled_features = Scaler.standard(
        orders.filter(in_split("train")), FEATURES
    ).scaled()
    orders = orders.withColumns({"features": scaled_features, "label": F.col("late")})
    training_frame = TrainingFrame.of(
        orders.filter(in_split("train")), "delivery_id", "label"
    )
    epoch_results = NETWORK.epochs(
        training_frame, orders.filter(in_split("validation"))
    )
    history = [metrics for metrics, _ in itertools.islice(epoch_results, epochs)]
    learning_curve = create_literal_df(spark, history, EPOCH_SCHEMA)
    return learning_curve.select(
        "epoch", "train_rows", "validation_rows", "train_loss", "validation_loss"
    )


JOBS = (
    delivery_lateness_holdout,
    delivery_open_order_prediction,
    delivery_network_training,
)
