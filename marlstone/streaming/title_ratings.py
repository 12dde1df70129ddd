"""Streaming aggregation of the rating count and mean rating per title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.plans.ratings.summaries import (
    POPULAR_RATING_COUNT_THRESHOLD,
    filter_titled_items,
)
from marlstone.sources.outputs import JobOutput
from marlstone.sources.snapshots import SnapshotStore
from marlstone.sources.tables import read_table
from marlstone.streaming.arrivals import (
    FILES_PER_BATCH,
    run_available_now,
    read_table_stream,
)

_SCHEMAS = {
    "titles": "title string, rating_count bigint, rating_sum double, last_rated_at bigint"
}


def _aggregate_ratings(ratings: DataFrame, group_key: str) -> DataFrame:
    return ratings.groupBy(group_key).agg(
        F.sum("rating_count").alias("rating_count"),
        F.sum("rating_sum").alias("rating_sum"),
        F.max("last_rated_at").alias("last_rated_at"),
    )


def track_title_ratings(
    spark: SparkSession,
    data_dir: str,
    arrivals: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming ratings into the per-title ``summary`` and return it with recommendable titles flagged.

    Late and duplicate rows are all counted. The summary is the job's only state and is versioned by
    batch ID, so the upsert is idempotent when a micro-batch is replayed after a restart.
    """
    job_output = JobOutput(spark, output)
    store = SnapshotStore(spark, job_output.path("summary"), _SCHEMAS)
    titles = filter_titled_items(read_table(spark, data_dir, "titles"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = store.latest()
        if batch_id > snapshot.version:
            # Pre-aggregate by item so that popular items do not skew the join.
            updates = (
                _aggregate_ratings(batch, "item_id")
                .join(titles, "item_id")
                .drop("item_id")
            )
            store.publish(
                batch_id,
                titles=_aggregate_ratings(
                    snapshot.read("titles").unionByName(updates), "title"
                ),
            )

    ratings = read_table_stream(spark, arrivals, "ratings", files_per_batch).filter(
        F.col("rating").isNotNull()
    )
    rating_increments = ratings.select(
        "item_id",
        F.lit(1).alias("rating_count"),
        F.col("rating").alias("rating_sum"),
        F.col("rated_at").alias("last_rated_at"),
    )
    run_available_now(
        rating_increments.writeStream.foreachBatch(upsert_batch), job_output
    )

    summary = store.latest().read("titles")
    count = F.col("rating_count")
    mean = (F.col("rating_sum") / count).alias("mean_rating")
    return summary.select(
        "title",
        count,
        mean,
        "last_rated_at",
        (count > POPULAR_RATING_COUNT_THRESHOLD).alias("recommendable"),
    )


JOBS = (track_title_ratings,)
