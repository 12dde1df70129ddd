"""Exact column statistics.

Most are derived from value counts, which are partially aggregated before the shuffle. A heavily skewed value
therefore costs no more than a rare one, and no task ever holds all of a column's values.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from marlstone.functions.scalars import commonest, correlation
from marlstone.operators.joins import join_with_suffixes, with_group_totals
from marlstone.operators.ordering import with_running_totals
from marlstone.operators.reshaping import get_columns_by_type, unpivot_columns
from marlstone.workspace import create_literal_df, materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str = "string",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row count (``rows``) per group, ``column_name`` and ``value``, including nulls."""
    unpivoted_df = unpivot_columns(df, columns, data_type, by)
    return unpivoted_df.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("rows")
    )


def _non_null_count() -> Column:
    return F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)


def compute_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null value's count and its frequency among the column's non-null rows and among all rows."""
    counts_df = materialize(value_counts(df, columns))
    totals_df = with_group_totals(
        counts_df,
        ["column_name"],
        present=F.sum(_non_null_count()),
        all_rows=F.sum("rows"),
    )
    return totals_df.filter(F.col("value").isNotNull()).select(
        *counts_df.columns,
        (F.col("rows") / F.col("present")).alias("share_of_present"),
        (F.col("rows") / F.col("all_rows")).alias("share_of_all"),
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    null_counts_df = df.agg(
        *(F.count_if(F.col(name).isNull()).alias(name) for name in df.columns)
    )
    return null_counts_df.unpivot([], df.columns, "column_name", "missing")


def audit_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute non-null and null counts per column, and the class balance of the binary ``labels``, in one scan."""

    def build_counts_struct(name: str) -> Column:
        classes = {"negatives": F.col(name) == 0, "positives": F.col(name) == 1}
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("present"),
            F.count_if(F.col(name).isNull()).alias("missing"),
            *(
                (F.count_if(cond) if name in labels else F.lit(None))
                .cast("long")
                .alias(n)
                for n, cond in classes.items()
            ),
        )

    counts_df = df.agg(
        F.array(*map(build_counts_struct, df.columns)).alias("columns")
    ).select(F.inline("columns"))
    return counts_df.selectExpr(
        *(
            "column_name",
            "present",
            "missing",
            "try_divide(missing, present + missing) as missing_share",
        ),
        *("negatives", "positives", "try_divide(positives, present) as positive_share"),
    )


def compare_null_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare null counts per column before and after a cleaning step, to verify that it filled the expected nulls."""
    return join_with_suffixes(
        count_nulls(before_df),
        count_nulls(after_df),
        ["column_name"],
        ("_before", "_after"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the data type, null count and distinct count of every column. Null counts as one distinct value."""
    # Adding zero normalizes -0.0 to 0.0; otherwise they would be distinct after the cast to string.
    normalized_df = df.withColumns(
        {name: F.col(name) + 0 for name in get_columns_by_type(df, FractionalType)}
    )
    stats_df = (
        value_counts(normalized_df, df.columns)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(_non_null_count()).alias("present"),
            F.count("*").alias("distinct_values"),
        )
    )
    dtypes_df = create_literal_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    null_count = F.col("missing")
    has_nulls = F.col("missing") > 0
    exact_percent = F.try_divide(
        null_count.cast("decimal(19, 0)") * 100, F.col("row_count")
    )
    null_rank_window = Window.partitionBy(has_nulls).orderBy(
        null_count.desc(), "column_name"
    )
    return (
        dtypes_df.join(stats_df, "column_name", "left")
        .fillna(0)
        .withColumn("missing", F.col("row_count") - F.col("present"))
        .select(
            "column_name",
            "data_type",
            "row_count",
            "present",
            "missing",
            F.bround(exact_percent, 1).cast("double").alias("missing_pct"),
            "distinct_values",
            F.when(has_nulls, F.row_number().over(null_rank_window)).alias(
                "missing_place"
            ),
        )
    )


def describe_categorical_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null count, cardinality, mode and mode count per group and column."""
    return (
        value_counts(df, columns, by=by)
        .groupBy(*by, "column_name")
        .agg(
            F.sum(_non_null_count()).alias("present"),
            F.count("value").alias("levels"),
            commonest("value", "rows").alias("top_level"),
            F.nullifzero(F.max(_non_null_count())).alias("top_count"),
        )
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that computes a linearly interpolated quantile from value counts with running totals."""
    position = (F.col("total_rows") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("running_rows") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def describe_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max, exact quartiles and mode per group and column."""
    counts_df = value_counts(df, columns, "double", by).withColumn(
        "rows", _non_null_count()
    )
    return _describe_value_counts(counts_df, [*by, "column_name"])


def describe_terms(documents_df: DataFrame, vocab_size: int) -> DataFrame:
    """Return the ``describe_numeric_columns`` statistics for each ``term_id`` in the sparse ``terms`` column.

    Absent terms are counted as zeros without densifying the vectors.
    """
    weights = documents_df.select(F.inline("terms")).groupBy(
        "term_id", F.col("weight").alias("value")
    )
    weights = materialize(weights.agg(F.count("*").alias("rows")))
    vocab_df = create_literal_df(
        documents_df.sparkSession, zip(range(vocab_size)), "term_id int"
    )
    zeros_df = vocab_df.join(
        weights.groupBy("term_id").agg(F.sum("rows").alias("listed")), "term_id", "left"
    ).select(
        "term_id",
        F.lit(0.0).alias("value"),
        (documents_df.count() - F.zeroifnull("listed")).alias("rows"),
    )
    return _describe_value_counts(
        weights.unionByName(zeros_df.filter(F.col("rows") > 0)), ["term_id"]
    )


def _describe_value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    value, row_count = F.col("value"), F.col("rows")
    df = with_group_totals(
        materialize(df),
        by,
        mean=F.try_divide(F.sum(value * row_count), F.sum(row_count)),
    )
    sum_of_squares = F.sum(row_count * F.pow(value - F.col("mean"), 2))
    return (
        with_running_totals(df, by, ["value"], ["rows"])
        .groupBy(*by)
        .agg(
            F.sum(row_count).alias("present"),
            F.max("mean").alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(row_count) - 1)).alias(
                "deviation"
            ),
            F.min(value).alias("lowest"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("highest"),
            commonest(value, "rows").alias("commonest"),
        )
    )


def approximate_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quartiles in one pass using mergeable sketches, with relative rank error at most ``1 / accuracy``."""
    quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        unpivot_columns(df, columns, "double", by)
        .filter(F.col("value").isNotNull())
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("present"),
            F.min("value").alias("lowest"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("value").alias("highest"),
        )
    )


def correlation_matrix(df: DataFrame, variables: Mapping[str, Column]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of variables, using pairwise complete rows.

    All pairs are aggregated in one pass, and the result for (a, b) is reused for (b, a).
    """
    names = list(variables)
    pairs = list(itertools.combinations_with_replacement(range(len(variables)), 2))
    values_df = df.select(
        *(
            value.cast("double").alias(f"v{i}")
            for i, value in enumerate(variables.values())
        )
    )
    stack_args = (
        column
        for i, (a, b) in enumerate(pairs)
        for column in (F.lit(i), f"v{a}", f"v{b}")
    )
    correlations_df = (
        values_df.select(
            F.stack(F.lit(len(pairs)), *stack_args).alias("pair", "x", "y")
        )
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            correlation(F.col("x"), F.col("y")).alias("correlation"),
        )
    )
    ordered_pairs = sorted(
        {
            (i, names[a], names[b])
            for i, pair in enumerate(pairs)
            for a, b in (pair, pair[::-1])
        }
    )
    matrix_df = create_literal_df(
        df.sparkSession, ordered_pairs, "pair int, column_a string, column_b string"
    )
    return (
        matrix_df.join(correlations_df, "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
    )
