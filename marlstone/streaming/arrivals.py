"""Helpers for reading a directory as a file stream and running queries with the available-now trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marlstone.sources.outputs import JobOutput
from marlstone.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream new rows of a table with its declared schema. Files are never skipped because of their age."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def run_available_now(writer: DataStreamWriter, out: JobOutput) -> None:
    """Process all available data in micro-batches, resuming from this output's checkpoint."""
    writer.option("checkpointLocation", out.path("progress")).trigger(
        availableNow=True
    ).start().awaitTermination()
