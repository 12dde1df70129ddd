"""Corpus table schemas and row-handling utilities shared by the operators."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marlstone.functions.randomness import uniform

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Coalesce null text to an empty string, the convention for all operators."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str = "text") -> Column:
    """Count the ``words`` in a text."""
    return F.size(words(text)).cast("long")


def row_key(id_column: str = "doc_id") -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def is_in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def pack_columns(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``temp_cols`` can be added without name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_columns(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append ``result_cols``, replacing any of the same name."""
    input_names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    # In a single select, a result expression could resolve to an input column instead of the same-named temporary one.
    with_results = packed.select(
        "row", *(value.alias(name) for name, value in result_cols.items())
    )
    return with_results.select(
        *(F.col("row")[name].alias(name) for name in input_names), *result_cols
    )


def sample_examples(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Sample up to ``most`` rows from ``labels``, which must be unique by ``doc_id``, and join in their ``text``.

    Ids are sampled before any text is read. If an id has several texts, the first in sort order is used.
    """
    matched_labels = labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    sample_key = uniform("examples", "doc_id")
    # Prefiltering keeps the smallest sample keys and reduces the input to the final top-k task.
    candidates = matched_labels.where(
        sample_key < (2 * most + 100) / max(matched_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(most)
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(*labels.columns)
        .agg(F.min("text").alias("text"))
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` of ``text`` each. Longer texts are never split."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            # Add a fixed per-row overhead so that empty texts also count towards the batch size.
            cumulative_bytes = get_bytes_and_offsets(batch["text"])[1][
                1:
            ] + 16 * np.arange(1, len(batch) + 1)
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Stream each partition's rows through ``func``, deserializing about one megabyte at a time."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            chunk_rows = 1 + (len(batch) << 20) // (batch.nbytes + 1)
            for start in range(0, len(batch), chunk_rows):
                yield from batch.slice(start, chunk_rows).to_pylist()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in itertools.batched(func(iter_records(batches)), batch_rows):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_partition, schema)
