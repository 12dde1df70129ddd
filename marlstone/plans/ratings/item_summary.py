"""A persisted per-item summary, updated incrementally from new rating files without rereading existing ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.operators.joins import lookup_join
from marlstone.plans.landed.files import landed_lines
from marlstone.sources.lines import parse_ratings
from marlstone.sources.outputs import JobOutput
from marlstone.sources.snapshots import NO_VERSION, SnapshotStore
from marlstone.sources.tables import read_table
from marlstone.workspace import materialize

_SCHEMAS = {
    "items": "item_id bigint, rating_count bigint, rating_sum double, added bigint",
    "merged_files": "file_id bigint",
}


def _totals(ratings: DataFrame) -> DataFrame:
    non_null_ratings = ratings.filter(F.col("rating").isNotNull())
    return non_null_ratings.groupBy("item_id").agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )


class ItemSummary:
    """Per-item rating totals, committed together with the merged file IDs so each file is counted exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = SnapshotStore(spark, path, _SCHEMAS)
        self.current = self.store.latest()

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize the summary from existing ratings, unless a snapshot already exists."""
        if self.current.version == NO_VERSION:
            items = _totals(ratings).withColumn("added", F.lit(0).cast("long"))
            self._publish(items, self.current.read("merged_files"))

    def _publish(self, items: DataFrame, merged_files: DataFrame) -> None:
        self.current = self.store.publish(
            self.current.version + 1, items=items, merged_files=merged_files
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert item totals using the valid ratings from files that have not been merged yet."""
        merged_files = self.current.read("merged_files")
        new_files = materialize(
            lines.select("file_id")
            .distinct()
            .join(merged_files, "file_id", "left_anti")
        )
        if new_files.isEmpty():
            return
        batch_totals = _totals(
            parse_ratings(lookup_join(lines, new_files, ["file_id"], "left_semi"))
        )
        items = (
            self.current.read("items")
            .unionByName(batch_totals.withColumn("added", F.col("rating_count")))
            .groupBy("item_id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("rating_count", "rating_sum", "added")
                )
            )
        )
        self._publish(items, merged_files.unionByName(new_files))

    def read(self) -> DataFrame:
        """Return each item's rating count and mean, the number ``added`` by merges, and the upsert ``outcome``."""
        added = F.col("added")
        count = F.col("rating_count")
        outcome = (
            F.when(added == 0, "unchanged")
            .when(added == count, "inserted")
            .otherwise("updated")
        )
        mean = (F.col("rating_sum") / count).alias("mean_rating")
        return self.current.read("items").select(
            "item_id", count, mean, added, outcome.alias("outcome")
        )


def item_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Merge newly landed rating files into the per-item summary. Reuse the same ``output`` for incremental runs."""
    summary = ItemSummary(spark, JobOutput(spark, output).path("item_summary"))
    summary.start_from(read_table(spark, data_dir, "ratings"))
    summary.merge(landed_lines(spark, data_dir, "ratings", files))
    return summary.read()


JOBS = (item_summary_upsert,)
