"""Helpers for storing intermediate results and running Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="marlstone-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet, which compresses repetitive data far better and supports column pruning."""
    path = new_shared_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect fitted state, such as category levels, to the driver. Raise if it exceeds ``max_rows`` rows."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}.")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or fitted values, embedded in the query plan so reads need no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, which AQE would otherwise coalesce by byte size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_partitions(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a table scan with few partitions across all cores, ahead of expensive per-row work.

    A table that already has enough partitions is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if frame.rdd.getNumPartitions() > parallelism
        else frame.repartition(parallelism, *partition_cols)
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions on up to ``max_workers`` threads and return their results in input order."""
    with ThreadPoolExecutor(
        min(max_workers or MAX_CONCURRENT_ACTIONS, MAX_CONCURRENT_ACTIONS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
