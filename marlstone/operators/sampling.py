"""Deterministic splits, folds, resampling and augmentation.

Random values are derived from a hash of the row key, so results do not depend on partitioning or row order.
"""

import itertools
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import optimization_barrier, sparse_entry
from marlstone.functions.randomness import random_key, standard_normal, uniform
from marlstone.operators.joins import lookup_join, with_group_totals
from marlstone.operators.ordering import with_row_number
from marlstone.workspace import (
    materialize,
    get_shuffle_partitions,
    ensure_min_partitions,
)

# The range from which each noisy copy's relative standard deviation is sampled.
NOISE_RANGE = (0.05, 0.15)

# Approximate number of sparse entries each task outputs when generating noisy copies.
ENTRIES_PER_TASK = 2_000_000


def random_split(key: str, holdouts: Mapping[str, float]) -> Column:
    """Return each row's split name without a shuffle.

    Each split in ``holdouts`` gets its fraction of the rows, within sampling error. The rest go to 'train'.
    """
    rand = uniform("split", key)
    upper_bounds = itertools.accumulate(holdouts.values())
    return F.coalesce(
        *(F.when(rand < bound, name) for name, bound in zip(holdouts, upper_bounds)),
        F.lit("train"),
    )


def in_split(name: str) -> Column:
    """Return whether a row belongs to the named split."""
    return F.col("split") == name


def _floor_share(size_col: str, fraction: Fraction) -> Column:
    return F.expr(f"({size_col} * {fraction.numerator}) div {fraction.denominator}")


def shuffle_rows(
    df: DataFrame, keys: list[str], output_col: str, size: str | None = None
) -> DataFrame:
    """Number the rows from 1 in a random order. ``keys`` must uniquely identify a row."""
    return with_row_number(
        df, [random_key("shuffle", *keys), *keys], output_col, size=size
    )


def train_validation_test_split(
    df: DataFrame, key: str, train_fraction: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Add a ``split`` with exact sizes: ``train_fraction`` for train, and the rest halved into validation and test."""
    row_number = F.col("_place")
    train_size = _floor_share("_rows", train_fraction)
    validation_size = F.shiftright(F.col("_rows") - train_size, 1)
    split = F.when(row_number <= train_size, "train").when(
        row_number <= train_size + validation_size, "validation"
    )
    shuffled_df = shuffle_rows(df, [key], "_place", size="_rows")
    return shuffled_df.select(*df.columns, split.otherwise("test").alias("split"))


def ordered_split(
    df: DataFrame, key: str, train_fraction: Fraction, holdout_name: str
) -> DataFrame:
    """Add a ``split``: 'train' for the first ``train_fraction`` of rows in key order, ``holdout_name`` for the rest."""
    split = F.when(
        F.col("_place") <= _floor_share("_rows", train_fraction), "train"
    ).otherwise(holdout_name)
    return with_row_number(df, [key], "_place", size="_rows").select(
        *df.columns, split.alias("split")
    )


def _shuffle_within_classes(
    df: DataFrame, key: str, label: str, salt: str
) -> DataFrame:
    return ensure_min_partitions(
        with_row_number(df, [label, random_key(salt, key), key], "_place", first=0), key
    )


def stratified_split(
    df: DataFrame, key: str, label: str, train_fraction: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Add ``class_size``, ``train_size`` and a train/test ``split`` with an exact train size for each class."""
    shuffled_df = _shuffle_within_classes(df, key, label, "stratified split")
    in_train = F.col("_place") - F.col("_first") < F.col("train_size")
    return (
        with_group_totals(
            shuffled_df, [label], class_size=F.count("*"), _first=F.min("_place")
        )
        .withColumn("train_size", _floor_share("class_size", train_fraction))
        .withColumn("split", F.when(in_train, "train").otherwise("test"))
        .drop("_place", "_first")
    )


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, num_folds: int, output_col: str = "fold"
) -> DataFrame:
    """Assign rows to folds round-robin, class by class, to balance both class counts and fold sizes."""
    shuffled_df = _shuffle_within_classes(df, key, label, output_col)
    return shuffled_df.select(
        *df.columns, (F.col("_place") % num_folds).cast("int").alias(output_col)
    )


def assign_random_folds(df: DataFrame, key: str, num_folds: int) -> DataFrame:
    """Randomly assign rows to evenly sized folds."""
    shuffled_df = shuffle_rows(df, [key], "_place")
    return shuffled_df.select(
        *df.columns, (F.col("_place") % num_folds).cast("int").alias("fold")
    )


def with_balanced_weights(
    df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``class_size`` and a ``row_weight`` that, per group, has mean 1 and gives all classes equal total weight."""
    class_sizes_df = materialize(
        df.groupBy(*by, label).agg(F.count("*").alias("class_size"))
    )
    weights_df = with_group_totals(
        class_sizes_df, by, even_size=F.avg("class_size")
    ).select(
        *by,
        label,
        "class_size",
        (F.col("even_size") / F.col("class_size")).alias("row_weight"),
    )
    return lookup_join(df, weights_df, [*by, label], "inner").select(
        *df.columns, "class_size", "row_weight"
    )


def upsample(df: DataFrame, key: str, is_minority: Column) -> DataFrame:
    """Resample the minority class with replacement to match the size of the majority class.

    ``draw_no`` distinguishes repeated samples of a row and is null for majority rows. If either class is empty,
    there is nothing to balance and the result is empty.
    """
    majority_df = df.filter(~is_minority).withColumn(
        "draw_no", F.lit(None).cast("long")
    )
    minority_count, majority_count = df.agg(
        F.count_if(is_minority), F.count_if(~is_minority)
    ).first()
    if not minority_count or not majority_count:
        return majority_df.limit(0)
    minority_df = with_row_number(df.filter(is_minority), [key], "_ticket", first=0)
    draws_df = df.sparkSession.range(majority_count).select(
        F.col("id").alias("draw_no"),
        F.pmod(random_key("upsample", "id"), F.lit(minority_count)).alias("_ticket"),
    )
    return majority_df.unionByName(
        lookup_join(draws_df, minority_df, ["_ticket"], "inner").drop("_ticket")
    )


def with_noisy_copies(df: DataFrame, key: str, num_copies: int) -> DataFrame:
    """Return each row as ``copy_no`` 0, plus ``num_copies`` copies with multiplicative noise on the sparse ``terms``.

    All rows with the same copy number share the standard deviation ``sigma``. Noisy weights are clipped to [0, 1].
    """

    def add_noise(term: Column) -> Column:
        return sparse_entry(
            term["term_id"], _noisy_weight(key, term["term_id"], term["weight"])
        )

    terms = F.when(F.col("copy_no") > 0, F.transform("terms", add_noise)).otherwise(
        F.col("terms")
    )
    return _with_copy_numbers(df, num_copies).withColumn("terms", terms)


def generate_noisy_entries(df: DataFrame, key: str, num_copies: int) -> DataFrame:
    """Return the ``term_id`` and ``weight`` of every ``with_noisy_copies`` entry, partitioned by term and ``part``.

    Only the original entries are shuffled. Each task generates the copies for its own terms, so equal entries are
    co-located. Frequent terms are replicated across tasks, each of which keeps the weights that hash to its ``part``.
    """
    entries_df = df.select(key, F.inline("terms"))
    weight = F.col("weight")
    num_tasks = max(
        get_shuffle_partitions(df.sparkSession),
        entries_df.count() * (num_copies + 1) // ENTRIES_PER_TASK,
    )
    salted_df = (
        with_group_totals(
            entries_df,
            ["term_id"],
            parts=F.ceil(F.count("*") * (num_copies + 1) / ENTRIES_PER_TASK),
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .repartition(num_tasks, "term_id", "part")
    )
    noisy = F.when(
        F.col("copy_no") > 0, _noisy_weight(key, F.col("term_id"), weight)
    ).otherwise(weight)
    copies_df = _with_copy_numbers(salted_df, num_copies).select(
        "term_id", "part", "parts", optimization_barrier(noisy).alias("weight")
    )
    return copies_df.filter(F.pmod(F.xxhash64(weight), "parts") == F.col("part")).drop(
        "parts"
    )


def _with_copy_numbers(df: DataFrame, num_copies: int) -> DataFrame:
    min_sigma, max_sigma = NOISE_RANGE
    sigma = F.when(
        F.col("copy_no") > 0,
        min_sigma + (max_sigma - min_sigma) * uniform("noise level", "copy_no"),
    )
    copies_df = df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), F.lit(num_copies)))
    )
    return copies_df.withColumn("sigma", sigma.otherwise(0.0))


def _noisy_weight(key: str, term_id: Column, weight: Column) -> Column:
    factor = 1 + F.col("sigma") * standard_normal("noise", key, "copy_no", term_id)
    return F.greatest(F.lit(0.0), F.least(weight * factor, F.lit(1.0)))
