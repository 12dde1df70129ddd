"""Running accuracy of deployed classifiers, computed from a stream of scored cases that may contain duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions.arrays import argmax
from marlstone.functions.scalars import predicted_class
from marlstone.sources.outputs import JobOutput
from marlstone.sources.snapshots import SnapshotStore
from marlstone.streaming.arrivals import (
    FILES_PER_BATCH,
    run_available_now,
    read_table_stream,
)

_SCHEMAS = {
    "accuracy": "task string, model_name string, cases bigint, correct bigint, accuracy double"
}


def running_accuracy(scores: DataFrame) -> DataFrame:
    """Deduplicate cases and compute the case count, correct count and accuracy per task and model.

    Duplicates can arrive arbitrarily late, so there is no watermark and every case's key stays in state. The state is
    evenly partitioned by that key; use the RocksDB state store for it, as ``build_session`` does.
    """
    task = F.col("task")
    predicted = F.when(task == "binary", predicted_class("score")).when(
        task == "multiclass", argmax("class_probs")
    )
    return (
        scores.select(
            "case_id",
            "task",
            "model_name",
            (predicted == F.col("actual")).alias("is_correct"),
        )
        .filter(F.col("is_correct").isNotNull())
        .dropDuplicates(["case_id", "task", "model_name"])
        .groupBy("task", "model_name")
        .agg(F.count("*").alias("cases"), F.count_if("is_correct").alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("cases"))
    )


def track_model_accuracy(
    spark: SparkSession,
    arrivals: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish a snapshot of every classifier's accuracy to ``figures`` after each micro-batch of scored cases."""
    out = JobOutput(spark, output)
    store = SnapshotStore(spark, out.path("figures"), _SCHEMAS)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.publish(batch_id, accuracy=batch_df)

    accuracy_df = running_accuracy(
        read_table_stream(spark, arrivals, "model_scores", files_per_batch)
    )
    run_available_now(
        accuracy_df.writeStream.outputMode("complete").foreachBatch(publish_batch), out
    )
    return store.latest().read("accuracy")


JOBS = (track_model_accuracy,)
