"""Rating aggregates per title. Item IDs whose titles match exactly are grouped together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions.scalars import COMPARISON_DECIMALS
from marlstone.operators.binning import Measure, histogram
from marlstone.operators.joins import lookup_join
from marlstone.operators.ordering import with_row_number
from marlstone.sources.tables import read_table
from marlstone.workspace import materialize

# A title needs more ratings than this to be recommended.
POPULAR_RATING_COUNT_THRESHOLD = 100

# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%.
SKETCH_PRECISION = 14


def filter_titled_items(titles: DataFrame) -> DataFrame:
    """Drop items with a null title, so their ratings are excluded from all aggregates."""
    return titles.filter(F.col("title").isNotNull())


def _read_ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings").filter(F.col("rating").isNotNull())
    return lookup_join(
        ratings,
        filter_titled_items(read_table(spark, data_dir, "titles")),
        ["item_id"],
        "inner",
    )


def summarize_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute ``rating_count`` and ``mean_rating`` per title, pre-aggregating by item before the join."""
    item_totals = ratings.groupBy("item_id").agg(
        F.count("rating").alias("ratings"), F.sum("rating").alias("stars")
    )
    count = F.sum("ratings")
    mean = F.try_divide(F.sum("stars"), F.sum("ratings"))
    by_title = item_totals.join(filter_titled_items(titles), "item_id").groupBy("title")
    return by_title.agg(count.alias("rating_count"), mean.alias("mean_rating"))


def _build_title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_titles(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "titles")
    )


def title_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's mean rating and rating count, with its rank by each metric."""
    ranked_by_count = with_row_number(
        _build_title_summary(spark, data_dir),
        [F.desc("rating_count"), "title"],
        "place_by_count",
    )
    mean_rating_desc = F.round("mean_rating", COMPARISON_DECIMALS).desc_nulls_last()
    return with_row_number(
        ranked_by_count, [mean_rating_desc, "title"], "place_by_mean"
    )


def title_rating_histograms(
    spark: SparkSession, data_dir: str, bins: int = 70
) -> DataFrame:
    """Compute histograms of rating count and mean rating per title, to help choose a minimum support threshold."""
    rated_titles = materialize(
        _build_title_summary(spark, data_dir).filter(F.col("rating_count") > 0)
    )
    measures = [
        Measure(name, F.col(name), bins) for name in ("rating_count", "mean_rating")
    ]
    return histogram(rated_titles, measures, "title_count")


def title_raters_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each title using mergeable HyperLogLog sketches."""
    approx_user_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", SKETCH_PRECISION)
    )
    return (
        _read_ratings_with_titles(spark, data_dir)
        .groupBy("title")
        .agg(
            F.count("*").alias("rating_count"),
            F.least(approx_user_count, F.count("*")).alias("raters"),
        )
    )


def user_title_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-title matrix of mean ratings, with one sparse row per user, bounded by the catalogue size."""
    return (
        _read_ratings_with_titles(spark, data_dir)
        .groupBy("user_id", "title")
        .agg(F.avg("rating").alias("rating"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("title", "rating"))).alias("cells"))
        .select(
            "user_id",
            F.col("cells.title").alias("rated_titles"),
            F.col("cells.rating").alias("mean_ratings"),
        )
    )


JOBS = (
    title_rating_summary,
    title_rating_histograms,
    title_raters_approximate,
    user_title_matrix,
)
