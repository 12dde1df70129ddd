"""Mix sources to target weights with Pareto order sampling (Rosén 1997), using only DataFrame operations.

Running totals are computed over sorted ranges of pre-aggregated rows, so even a large source is spread across many
tasks. The resulting plan has one row per source, and each document looks up its copy count, so no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal
from marlstone.functions.randomness import uniform
from marlstone.llm.documents import pack_columns, unpack_columns
from marlstone.operators.joins import join_by_key, lookup_join, with_group_totals
from marlstone.operators.ordering import with_row_number, with_running_totals
from marlstone.workspace import materialize


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "turn", first=0
    )
    return sources.select(
        "source",
        array_literal(weights, "array<double>")[F.col("turn") % len(weights)].alias(
            "weight"
        ),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    volume: float = 1.5,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: str = "mix",
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and its source's ``source_size`` and ``target``.

    A budget of ``volume`` times the corpus size is split across sources by ``weights``. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources. Every document gets one
    copy per full pass over its source that fits in the target. The remainder is sampled with inclusion probability
    proportional to ``priority`` (default: size), capped at 1. Documents are ranked by random odds divided by inclusion
    odds, and the sample has a fixed size: it is cut off at the rank that comes closest to the target. With a ``size``
    of 1, this gives a fixed number of documents.

    Null is treated as a source of its own, and a source without a positive weight gets no copies. A null or negative
    size or priority counts as 0. Rows with the same source, id (including null) and priority are sampled together. The
    three output columns overwrite input columns of the same name. Empty input gives empty output.
    """
    packed = pack_columns(
        docs,
        source=F.struct("source"),
        size=F.greatest(size, F.lit(0)).cast("long"),
        stated=F.lit(None) if priority is None else F.greatest(priority, F.lit(0)),
        draw=uniform(seed, "doc_id"),
    ).withColumn("priority", F.coalesce("stated", "size").cast("double"))
    units = materialize(packed.select("source", "size", "priority", "draw"))
    plan = _with_inclusion_scale(
        units, _compute_source_targets(units, weights, volume, max_copies)
    )
    plan = materialize(
        join_by_key(plan, _compute_rank_cutoffs(units, plan), "source", "left")
    )
    is_sampled = F.coalesce(_pareto_rank() <= F.col("last_rank"), F.lit(False))
    return unpack_columns(
        lookup_join(packed, plan, ["source"]),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(F.col("whole") + is_sampled.cast("int")).cast("int"),
    )


def repeat_copies(mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``mix_sources`` ``copies`` times, dropping the added columns."""
    repeated = mix.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return repeated.drop("source_size", "target", "copies")


def _compute_water_fill_levels(buckets: DataFrame, key_col: str) -> DataFrame:
    """Compute, per ``pool``, the ``level`` at which ``least(capacity, level * weight)`` sums to its ``budget``.

    Buckets saturate in ascending order of capacity / weight. Assuming that any prefix is saturated never overestimates
    the level, and the assumption holds for one prefix, so the level is the maximum of these estimates.
    """
    sort_keys = [F.col("capacity") / F.col("weight"), key_col]
    totals = with_running_totals(
        buckets.filter(F.col("weight") > 0), ["pool"], sort_keys, ["capacity", "weight"]
    )
    remaining_budget = F.col("budget") - (F.col("running_capacity") - F.col("capacity"))
    remaining_weight = F.greatest(
        F.col("total_weight") - F.col("running_weight"), F.lit(0.0)
    ) + F.col("weight")
    return totals.groupBy("pool").agg(
        F.max(remaining_budget / remaining_weight).alias("level")
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into full copies (``whole``) and a remainder (``rest``)."""
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(F.struct("source").alias("source")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        join_by_key(sizes, source_weights, "source", "left").withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "capacity": F.col("source_size") * max_copies,
            }
        )
    )
    pooled = with_group_totals(
        sources.withColumn("pool", F.lit(True)),
        [],
        budget=F.sum("source_size") * volume,
    )
    level = (
        _compute_water_fill_levels(pooled, "source")
        .agg(F.zeroifnull(F.max("level")))
        .scalar()
    )
    return materialize(
        sources.select(
            "source",
            "source_size",
            F.least("capacity", level * F.col("weight")).alias("target"),
        )
        .withColumn(
            "whole", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )


def _with_inclusion_scale(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``scale`` from priority to inclusion probability that makes the expected sample size equal ``rest``."""
    priority_groups = units.groupBy("source", "priority").agg(
        F.sum("size").alias("capacity")
    )
    buckets = lookup_join(
        priority_groups, targets.filter(F.col("rest") > 0), ["source"], "inner"
    ).select(
        F.col("source").alias("pool"),
        F.col("rest").alias("budget"),
        "priority",
        "capacity",
        (F.col("capacity") * F.col("priority")).alias("weight"),
    )
    scales = _compute_water_fill_levels(buckets, "priority").toDF("source", "scale")
    return materialize(join_by_key(targets, scales, "source", "left"))


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, and null if it is 0."""
    probability = F.least(F.zeroifnull("scale") * F.col("priority"), F.lit(1.0))
    return F.try_divide(
        F.col("draw") * (1 - probability), (1 - F.col("draw")) * probability
    )


def _compute_rank_cutoffs(units: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute, per source, the cutoff rank at which the cumulative size is closest to its ``rest``."""
    ranks = (
        lookup_join(units, plan, ["source"])
        .groupBy("source", "rest", _pareto_rank().alias("rank"))
        .agg(F.sum("size").alias("size"))
        .filter(F.col("rank").isNotNull())
    )
    return (
        with_running_totals(ranks, ["source"], ["rank"], ["size"])
        .filter(F.col("running_size") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
