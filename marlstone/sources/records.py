"""Splittable record reader for CSV files with multiline quoted values.

Spark's built-in reader uses one task per multiline file, because a split may start inside a quoted value. Under
RFC 4180, however, only a line with an odd number of quotes opens or closes a multiline record. These lines are counted
per split, a running sum over each file's splits assigns lines to records, and only multiline records are shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marlstone.functions.scalars import matches
from marlstone.operators.joins import lookup_join
from marlstone.workspace import materialize, store

# A stray quote can make the rest of a file look like one record. Fail the read before a task buffers more than this.
MOST_RECORD_BYTES = 256 << 20


class Records(NamedTuple):
    """Header records (one per file) and data records, as raw text in a ``record`` column without line terminators."""

    headers: DataFrame
    rows: DataFrame


def read_records(
    spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8"
) -> Records:
    """Read records from files with LF or CRLF line endings, skipping blank lines.

    The ``encoding`` must be ASCII-compatible. An unclosed quote, or a quote opened mid-value, fails the read.
    """
    lines = _with_record_numbers(_materialize_lines(spark, path, encoding))
    record_sizes = (
        lines.filter("record_no is not null")
        .groupBy("file", "record_no")
        .agg(F.sum("bytes").alias("bytes"))
    )
    if oversized := record_sizes.filter(F.col("bytes") > MOST_RECORD_BYTES).first():
        raise ValueError(
            f"{oversized.file} has a record of {oversized.bytes:,} bytes, or a stray quote."
        )
    return Records(
        _merge_multiline_records(lines.filter("in_header"), sep),
        _merge_multiline_records(lines.filter("not in_header"), sep),
    )


def _running_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    running_total = 0
    for batch in batches:
        values = batch.to_numpy().astype(np.int64)
        yield pa.array(running_total + values.cumsum())
        running_total += values.sum()


def _materialize_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read and materialize lines to pin their input splits, which would otherwise vary with the executor count."""
    is_utf8 = encoding.upper() == "UTF-8"
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_no"),
        (
            F.col("value")
            if is_utf8
            else F.decode(F.col("value").cast("binary"), encoding)
        ).alias("line"),
    )
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    with_parity = lines.withColumns(
        {"bytes": F.octet_length("line"), "odd": quote_count % 2}
    )
    return store(
        with_parity.withColumn(
            "odd_in_task",
            F.arrow_udf(_running_sum, "bigint").asNondeterministic()("odd"),
        )
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_no`` to the lines of multiline records, and an ``in_header`` flag to every line."""
    splits = lines.groupBy("file", "split").agg(
        F.sum("odd").alias("odd"),
        F.max("odd_in_task").alias("odd_in_task"),
        F.min(F.struct("read_no", "odd")).alias("first"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    offset = F.sum("odd").over(file_window) - F.col("odd_in_task")
    offsets = splits.select(
        "file",
        "split",
        offset.alias("offset"),
        F.first("first").over(file_window).alias("first"),
    )
    odd_line_count = F.col("odd_in_task") + F.col("offset")
    record_no = F.when(
        (F.col("odd") == 1) | (odd_line_count % 2 == 1),
        F.shiftright(odd_line_count - 1, 1),
    )
    in_header = (F.col("read_no") == F.col("first.read_no")) | (
        (F.col("first.odd") == 1) & record_no.eqNullSafe(0)
    )
    with_offsets = lookup_join(lines, materialize(offsets), ["file", "split"], "inner")
    return with_offsets.withColumns({"record_no": record_no, "in_header": in_header})


def _merge_multiline_records(lines: DataFrame, sep: str) -> DataFrame:
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "read_no", "line")))["line"], "\n"
    )
    multiline = (
        lines.filter("record_no is not null")
        .groupBy("file", "record_no")
        .agg(record_text.alias("line"))
    )
    line = F.col("line")
    sep_re = rf"\x{{{ord(sep):x}}}"
    field_re = rf'(?:(?:"[^"]*+")++|[^"\n{sep_re}]*+)'
    error = F.raise_error(
        F.format_string("Stray quote in %s: %s", "file", F.left(line, F.lit(200)))
    )
    validated = multiline.select(
        F.when(
            matches(line, rf"(?:{field_re}{sep_re})*+{field_re}\r?"), line
        ).otherwise(error)
    )
    records = (
        lines.filter("record_no is null")
        .filter(~line.isin("", "\r"))
        .select("line")
        .union(validated)
    )
    return records.select(
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("record")
    )
