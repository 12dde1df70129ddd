"""Row numbers, running totals and top-k selection that never send a whole table or group to one task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal
from marlstone.workspace import materialize

Order = Sequence[Column | str]

# The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame,
    order: Order,
    output_col: str,
    first: int = 1,
    size: str | None = None,
) -> DataFrame:
    """Add a global row number starting at ``first`` and, optionally, a total row count column named ``size``.

    ``order`` must have no ties. Rows are range-partitioned and sorted, and each partition's row indices are offset
    by the row count of the preceding partitions. The sorted partitions are materialized, so the result is cheap
    to reread and executor loss cannot change the range boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK))
    )
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = itertools.accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=first
    )
    new_columns = {
        output_col: array_literal(offsets, "array<bigint>")[F.col("_range")]
        + F.col("_row")
    }
    if size:
        new_columns[size] = F.lit(sum(row_counts.values())).cast("long")
    return partitioned_df.withColumns(new_columns).drop("_range", "_row")


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Add a cumulative sum (``running_c``) and a group total (``total_c``) for each column ``c`` in ``sum_cols``.

    Sums are grouped by the ``by`` columns, which must not be null. The window is evaluated within each range
    partition. Only groups that span a partition boundary need sums from other partitions, so the broadcast
    holds at most two rows per partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *by,
            "_range",
            F.count("*").over(group_window).alias("_ranges"),
            *(
                F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in sum_cols
            ),
            *(
                (F.sum(name).over(group_window) - F.col(name)).alias(f"_other_{name}")
                for name in sum_cols
            ),
        )
        .filter(F.col("_ranges") > 1)
    )
    partition_window = Window.partitionBy(*by, "_range").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned_df.join(F.broadcast(offsets_df), [*by, "_range"], "left").select(
        *df.columns,
        *(
            (F.sum(c).over(running_window) + F.zeroifnull(f"_earlier_{c}")).alias(
                f"running_{c}"
            )
            for c in sum_cols
        ),
        *(
            (F.sum(c).over(total_window) + F.zeroifnull(f"_other_{c}")).alias(
                f"total_{c}"
            )
            for c in sum_cols
        ),
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def get_head_and_tail(
    df: DataFrame, key: str, head_size: int, tail_size: int
) -> DataFrame:
    """Return the rows with the smallest and largest keys, labelled by ``table_end`` and numbered within each end."""
    head_df = df.orderBy(key).limit(head_size).withColumn("table_end", F.lit("head"))
    tail_df = (
        df.orderBy(F.desc(key)).limit(tail_size).withColumn("table_end", F.lit("tail"))
    )
    row_number = F.row_number().over(Window.partitionBy("table_end").orderBy(key))
    return head_df.unionByName(tail_df).select(
        "table_end", row_number.alias("place"), *df.columns
    )
