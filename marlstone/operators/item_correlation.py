"""Item-item Pearson correlation over the users who rated both items, computed without a pivot."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal
from marlstone.functions.scalars import correlation
from marlstone.operators.joins import lookup_join
from marlstone.workspace import materialize, get_shuffle_partitions, store

# Approximate per-task limits on item pairs held in memory and on co-ratings aggregated into them.
PAIRS_PER_TASK = 1_000_000
CO_RATINGS_PER_TASK = 64_000_000

# Target number of ratings per task when joining them to correlated items.
VALUES_PER_TASK = 250_000


def _dealt_by_seed(users: DataFrame) -> DataFrame:
    """Split each user's ``seeds`` into hash buckets and repartition so that each partition holds a single bucket.

    There are enough buckets for each one's item pairs to fit in memory. Skewed buckets span multiple partitions.
    """
    co_ratings = F.size("seeds").cast("long") * F.size("items")
    total_load = users.agg(F.zeroifnull(F.sum(co_ratings))).first()[0]
    distinct_counts = (
        users.select(F.explode(name)).distinct().count()
        for name in ("seeds.item", "items")
    )
    num_buckets = (
        math.ceil(min(total_load, math.prod(distinct_counts)) / PAIRS_PER_TASK)
        if total_load > PAIRS_PER_TASK
        else 1
    )

    def get_bucket(seed: Column) -> Column:
        return F.pmod(F.hash(seed["item"]), F.lit(num_buckets))

    bucket = F.col("lane")
    bucketed_df = users.withColumn(
        "lane", F.explode(F.array_distinct(F.transform("seeds", get_bucket)))
    )
    bucketed_df = bucketed_df.withColumn(
        "seeds", F.filter("seeds", lambda seed: get_bucket(seed) == bucket)
    )
    seeds_df = users.select(
        F.size("items").alias("load"), F.explode("seeds").alias("seed")
    )
    loads = (
        dict(seeds_df.groupBy(get_bucket(F.col("seed"))).sum("load").collect())
        if num_buckets > 1
        else {0: total_load}
    )
    load_per_task = min(
        total_load // get_shuffle_partitions(users.sparkSession) + 1,
        CO_RATINGS_PER_TASK,
    )
    task_counts = [
        max(1, math.ceil(loads.get(bucket_id, 0) / load_per_task))
        for bucket_id in range(num_buckets)
    ]
    offset = array_literal(itertools.accumulate(task_counts, initial=0), "array<int>")[
        bucket
    ]
    return bucketed_df.repartitionById(
        sum(task_counts),
        offset
        + F.pmod(F.hash("user"), array_literal(task_counts, "array<int>")[bucket]),
    )


def item_correlations(values: DataFrame) -> DataFrame:
    """Compute ``shared_users`` and ``correlation`` for each ``seed`` and candidate ``item`` with a defined correlation.

    ``values`` has one row per ``user`` and ``item``, with columns ``value``, ``is_seed`` and ``is_candidate``.
    Per-user arrays are bounded by the catalogue size. Each task processes a subset of the seeds, so it can
    aggregate co-ratings by item pair in memory, and few tasks produce partial aggregates for the same pair.
    """
    rating = F.struct("item", "value")
    users = (
        values.groupBy("user")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("is_seed"), rating))).alias(
                "seeds"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("is_candidate"), F.struct("value", "item")))
            ).alias("candidates"),
        )
        .filter((F.size("seeds") > 0) & (F.size("candidates") > 0))
        # Primitive arrays with equal values adjacent produce far less shuffle data than arrays of structs.
        .select(
            "user",
            "seeds",
            F.col("candidates.item").alias("items"),
            F.col("candidates.value").alias("values"),
        )
    )
    return (
        _dealt_by_seed(store(users))
        .select(F.explode("seeds").alias("seed"), "items", "values")
        .select("seed", "values", F.posexplode("items").alias("position", "item"))
        .select("seed", "item", F.col("values")[F.col("position")].alias("value"))
        .groupBy(F.col("seed.item").alias("seed"), "item")
        .agg(
            F.count("*").alias("shared_users"),
            correlation(F.col("seed.value"), F.col("value")).alias("correlation"),
        )
        .filter(F.col("correlation").isNotNull())
    )


def unseen_item_scores(values: DataFrame, correlations_df: DataFrame) -> DataFrame:
    """Compute the ``score`` and number of contributing seeds (``links``) for each ``user`` and unrated ``item``.

    Each ``seed`` the user rated contributes its ``correlation`` with the item times its rating. Already rated items
    go through the same aggregation and are then filtered out, which avoids an anti join. ``values`` is read twice.

    Ratings are repartitioned by user before the join fans them out. If the correlations can be broadcast, the
    aggregation and any per-user ranking need no further shuffle.
    """
    num_partitions = max(
        get_shuffle_partitions(values.sparkSession), values.count() // VALUES_PER_TASK
    )
    ratings_df = values.select(
        "user", F.col("item").alias("seed"), "value"
    ).repartition(num_partitions, "user")
    neighbours_df = materialize(
        correlations_df.groupBy("seed").agg(
            F.collect_list(F.struct("item", "correlation")).alias("ends")
        )
    )
    rated_marker = F.struct(
        F.col("seed").alias("item"), F.lit(None).cast("double").alias("correlation")
    )
    exploded_neighbours = F.inline(
        F.array_append(F.coalesce("ends", F.array()), rated_marker)
    )
    joined_df = lookup_join(ratings_df, neighbours_df, ["seed"]).select(
        "user", "value", exploded_neighbours
    )
    # Decimal sums are exact regardless of summation order.
    grouped = joined_df.withColumn(
        "part", F.expr("cast(correlation * value as decimal(28, 14))")
    ).groupBy("user", "item")
    scores_df = grouped.agg(
        F.sum("part").alias("score"),
        F.count("part").alias("links"),
        F.count("*").alias("rows"),
    )
    return scores_df.filter("links = rows").drop("rows")
