"""Read and write a corpus as entropy-coded token ids.

A token folder holds one file per segment, a run of documents in ascending ``doc_id`` order. Each segment is
self-contained: it stores its document ids and lengths, and the ``rans`` frequency table, block checkpoints and encoded
words. Each file is uncompressed, single-row Parquet, so that Spark commits it atomically on any file system and sizes
can be read without loading the encoded words.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.llm import rans
from marlstone.llm.documents import rebatch, text_or_empty
from marlstone.llm.tokenizing import TextEncoder
from marlstone.operators.joins import lookup_join
from marlstone.operators.ordering import with_running_totals
from marlstone.workspace import materialize, get_shuffle_partitions

SEGMENT_SCHEMA = """
    segment bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>,
    table binary, checkpoints binary, words binary"""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    segment_bytes: int = 12 << 20,
) -> None:
    """Tokenize full texts, append ``end_id`` to each, and write them to a new folder in ascending ``doc_id`` order.

    Texts are shuffled once and tokenized once. A task holds one segment at a time: about ``segment_bytes`` of text or
    a single larger document. ``tokenizer_path`` only needs to exist on the driver.

    A null or empty text is encoded as just ``end_id``. Null ids sort last, ties are broken by a hash of the text,
    and duplicate rows are preserved. Other columns are ignored. Empty input produces a folder with no segments.
    """
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"]
            )
        for segment_id, batch in enumerate(
            rebatch(batches, segment_bytes), start=TaskContext.get().partitionId() << 32
        ):
            ids, end_offsets = broadcast_state.value["encoder"].encode(batch["text"])
            encoded = rans.encode(np.insert(ids, end_offsets, end_id))
            yield pa.record_batch(
                {
                    "segment": [segment_id],
                    "n_tokens": [len(ids) + len(end_offsets)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "doc_lengths": [np.diff(end_offsets, prepend=0) + 1],
                    **{
                        name: [values.tobytes()]
                        for name, values in encoded._asdict().items()
                    },
                }
            )

    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        # The last two partitioning keys spread a skewed id across several range partitions.
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(docs.sparkSession),
            F.asc_nulls_last("doc_id"),
            F.xxhash64("text"),
            "origin",
        )
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        .drop("origin")
    )
    segments = sorted_docs.mapInArrow(encode_partition, SEGMENT_SCHEMA)
    segments.write.option("maxRecordsPerFile", 1).parquet(folder, compression="none")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and validate a token folder, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document.

    ``start`` is the document's token offset in the corpus. ``ids`` are little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)
    sizes = with_running_totals(
        segments.select("segment", "n_tokens"), [], ["segment"], ["n_tokens"]
    )
    start_offsets = materialize(
        sizes.select(
            "segment", (F.col("running_n_tokens") - F.col("n_tokens")).alias("start")
        )
    )
    segments_with_offsets = lookup_join(segments, start_offsets, ["segment"])
    return segments_with_offsets.mapInArrow(
        _decode_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in (
        row.as_py() for batch in batches for row in batch.to_struct_array()
    ):
        ids = rans.decode(
            rans.EncodedTokens.from_bytes(
                *(segment[name] for name in rans.EncodedTokens._fields)
            )
        )
        offsets = np.cumsum([0, *segment["doc_lengths"]])
        if offsets[-1] != len(ids):
            raise ValueError(
                f"The documents of segment {segment['segment']} do not add up to its token ids."
            )
        buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(offsets) - 1, buffers
                ).cast(pa.binary()),
            }
        )
