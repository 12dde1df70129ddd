"""Join strategies that handle skewed keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from marlstone.workspace import materialize, get_shuffle_partitions, store

BROADCAST_BYTES = 64 << 20
SALT_SLOTS = 1 << 20
ROWS_PER_SALT = 1_000_000
TILE_ROWS = 8192

# Target output size per task when joining wide rows.
JOINED_BYTES_PER_TASK = 128 << 20

_ROW_OVERHEAD_BYTES = 32


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes in a join's hash table."""
    if isinstance(data_type, StringType | BinaryType):
        data_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        initial = F.lit(0).cast("long")
        data_bytes = F.aggregate(
            value,
            initial,
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
    else:
        return F.lit(8)
    return F.coalesce(data_bytes.cast("long"), F.lit(0)) + 8


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table to check whether its estimated size is within the broadcast threshold."""
    row_bytes = sum(
        _estimate_bytes(table[field.name], field.dataType) for field in table.schema
    )
    return (
        table.agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    ) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has few rows per key.

    The table is scanned first to estimate its size, so materialize it if it is expensive to compute. A small table is
    broadcast to avoid shuffling ``rows``. A large one uses a salted join, which reads ``rows`` twice; set
    ``costly_rows`` to store them first. ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(store(rows) if costly_rows else rows, table, on, how)


def lookup_join_wide(
    rows: DataFrame, table: DataFrame, key: str, values_per_row: int
) -> DataFrame:
    """Left join to a lookup table of wide rows, such as vectors, shuffling as few of ``rows`` as possible.

    If the table is too large to broadcast, its most frequently referenced keys are still broadcast. Only rows with
    the remaining keys are shuffled, into enough partitions to bound each task's output.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, "left")
    rows = store(rows)
    row_bytes = 8 * values_per_row + 2 * _ROW_OVERHEAD_BYTES
    key_counts_df = rows.groupBy(key).agg(F.count("*").alias("_uses"))
    hot_keys_df = materialize(
        key_counts_df.orderBy(F.desc("_uses"), key).limit(BROADCAST_BYTES // row_bytes)
    )
    hot_lookup_df = materialize(table.join(F.broadcast(hot_keys_df), key, "left_semi"))
    flagged_df = rows.join(F.broadcast(hot_keys_df), key, "left")
    is_hot_or_null = F.col("_uses").isNotNull() | F.col(key).isNull()
    hot_df, cold_df = (
        flagged_df.where(condition).drop("_uses")
        for condition in (is_hot_or_null, ~is_hot_or_null)
    )
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        (cold_df.count() + table.count()) * row_bytes // JOINED_BYTES_PER_TASK,
    )
    shuffled_df = cold_df.repartition(num_partitions, key).join(
        table.repartition(num_partitions, key).hint("merge"), key, "left"
    )
    return hot_df.join(F.broadcast(hot_lookup_df), key, "left").unionByName(shuffled_df)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``rows`` to spread them across tasks.

    The table's rows for a hot key are replicated once per salt value. The salt is a hash of the row and its
    input partition ID, so duplicate rows are spread too and task retries are deterministic. To bound the broadcast
    size, keys are hashed into ``SALT_SLOTS`` slots, each using the salt count of its most frequent key.
    """
    on = list(on)
    # Equal keys of different types would hash differently.
    join_keys = (
        F.col(name).try_cast(rows.schema[name].dataType.simpleString()) for name in on
    )
    slot = F.pmod(F.xxhash64(*join_keys), F.lit(SALT_SLOTS)).alias("_slot")
    hot_keys_df = (
        rows.groupBy(*on)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .where("_salts > 1")
    )
    hot_slots_df = materialize(
        hot_keys_df.groupBy(slot).agg(F.max("_salts").alias("_salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", slot)
            .join(F.broadcast(hot_slots_df), "_slot", "left")
            .select(*df.columns, salt)
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt(
        rows,
        F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), num_salts).alias(
            "_salt"
        ),
    )
    replicated_df = with_salt(
        table, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def join_by_key(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two potentially large tables on a key that is unique in each.

    Forces a sort-merge join because Spark's size estimates are unreliable after explodes and Python UDFs.
    """
    return left.join(right.hint("merge"), key, how)


def lookup_join_known_size(
    rows: DataFrame, table: DataFrame, key: str, numbers: int, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table known to hold ``numbers`` numeric values, without running a job. Its ``key`` must be unique.

    A small table is broadcast. A large one uses a sort-merge join, where adaptive execution splits skewed partitions.
    """
    return rows.join(
        table.hint("broadcast" if 16 * numbers <= BROADCAST_BYTES else "merge"),
        key,
        how,
    )


def with_group_totals(
    rows: DataFrame, by: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row. ``rows`` is read twice and the ``by`` columns must not be null.

    A window would send a whole group to one task; this aggregates first and joins the result back.
    """
    aggregates = [total.alias(name) for name, total in totals.items()]
    if not by:
        global_totals = rows.agg(F.struct(*aggregates)).scalar()
        return rows.withColumn("_totals", global_totals).select(
            *rows.columns, "_totals.*"
        )
    group_totals_df = materialize(rows.groupBy(*by).agg(*aggregates))
    return lookup_join(rows, group_totals_df, by, "inner").select(
        *rows.columns, *totals
    )


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str],
    how: str = "left",
) -> DataFrame:
    """Join two tables, appending ``suffixes`` to the non-key column names they share."""
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(on)
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for df, suffix in zip((left, right), suffixes, strict=True)
    )
    return left.join(right, list(on), how)


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare the left and right rows of each ``cell`` in tiles of about ``TILE_ROWS`` rows per side.

    A large cell is split into a grid of tiles that run as separate tasks, with each left-right pair in exactly
    one tile. ``compare`` returns only the matches to keep, so candidate pairs are never shuffled.
    Both inputs are read twice.
    """
    cells_df = left.select("cell", F.lit("left").alias("side")).union(
        right.select("cell", F.lit("right"))
    )
    tile_counts = (
        F.ceil(F.count_if(F.col("side") == side) / TILE_ROWS).alias(f"_{side}s")
        for side in ("left", "right")
    )
    grid_sizes_df = materialize(
        cells_df.groupBy("cell").agg(*tile_counts).where("_lefts > 0 and _rights > 0")
    )
    num_values = len(grid_sizes_df.columns) * grid_sizes_df.count()

    def group_by_tile(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            lookup_join_known_size(rows, grid_sizes_df, "cell", num_values)
            .withColumn(
                f"_{side}_tile", F.pmod(F.hash(*rows.columns), F.col(f"_{side}s"))
            )
            .withColumn(
                f"_{other_side}_tile",
                F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}s") - 1)),
            )
            # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
            .select(
                *(
                    F.col(name).alias(name)
                    for name in (*rows.columns, "_left_tile", "_right_tile")
                )
            )
            .repartition(
                get_shuffle_partitions(rows.sparkSession),
                "cell",
                "_left_tile",
                "_right_tile",
            )
            .groupBy("cell", "_left_tile", "_right_tile")
        )

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    tiles = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return tiles.applyInArrow(
        lambda left_tile, right_tile: compare(left_tile, right_tile).cast(arrow_schema),
        schema,
    )
