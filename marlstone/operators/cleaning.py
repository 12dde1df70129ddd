"""Outlier filtering, missing value imputation and rare category handling.

Fill values are fitted as plain dictionaries with one entry per column, so that they can be learned from
training data and applied to any other dataset.
"""

import functools
import operator
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.scalars import commonest
from marlstone.operators.joins import lookup_join
from marlstone.operators.profiling import describe_numeric_columns, value_counts
from marlstone.workspace import materialize


def is_at_most(column: str, upper_bound: float) -> Column:
    """Return a predicate that rejects values above ``upper_bound``. Nulls pass so they can be imputed later."""
    return F.col(column).isNull() | (F.col(column) <= upper_bound)


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all). Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(
        functools.reduce(
            operator.and_, (F.col(name).isNotNull() for name in columns or df.columns)
        )
    )


def means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column."""
    return df.agg(*(F.avg(name).alias(name) for name in columns)).first().asDict()


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact, interpolated median of each column."""
    return dict(
        describe_numeric_columns(df, columns).select("column_name", "q2").collect()
    )


def compute_modes(
    df: DataFrame, columns: Sequence[str], data_type: str = "string"
) -> dict[str, Any]:
    """Return the mode of each column, breaking ties by the smallest value when compared as ``data_type``."""
    counts_df = value_counts(df, columns, data_type)
    return dict(
        counts_df.groupBy("column_name").agg(commonest("value", "rows")).collect()
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with each column's fill value. A fill value of None leaves the column unchanged."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def collapse_rare(
    df: DataFrame, min_counts: Mapping[str, float], replacement: str = "other"
) -> DataFrame:
    """Replace values that occur fewer times than their column's minimum count with ``replacement``. Nulls are kept."""
    thresholds = F.create_map(
        *(
            F.lit(item)
            for name, count in min_counts.items()
            for item in (name, float(count))
        )
    )
    frequent_df = materialize(
        value_counts(df, list(min_counts)).filter(
            F.col("rows") >= thresholds[F.col("column_name")]
        )
    )
    collapsed_df = df
    for name in min_counts:
        lookup_df = frequent_df.filter(F.col("column_name") == name).select(
            F.col("value").alias(name), "rows"
        )
        is_rare = F.col(name).isNotNull() & F.col("_seen").isNull()
        collapsed_df = (
            lookup_join(
                collapsed_df, lookup_df.withColumnRenamed("rows", "_seen"), [name]
            )
            .withColumn(name, F.when(is_rare, replacement).otherwise(F.col(name)))
            .drop("_seen")
        )
    return collapsed_df.select(*df.columns)
