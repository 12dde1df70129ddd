"""Build a sharded training mix from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one, and documents how it handles null and empty texts, null sources
and ids, and duplicate rows. Extra columns pass through, except that the last stage overwrites ``shard`` and ``slot``.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions.randomness import random_key
from marlstone.llm import queries
from marlstone.llm.decontamination import remove_contaminated
from marlstone.llm.documents import (
    pack_columns,
    read_corpus,
    unpack_columns,
    word_count,
)
from marlstone.llm.mixing import cyclic_weights, mix_sources, repeat_copies
from marlstone.llm.sharding import assign_shards
from marlstone.llm.simhash import remove_near_duplicates
from marlstone.sources.outputs import JobOutput


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.7. Null text is scored as an empty string.

    If no document has a training label, the classifier is untrained and all documents are kept.
    """
    model = queries.train_quality_model(spark, docs, sf_dir)
    return (
        model.keep_good(docs, queries.QUALITY_THRESHOLD)
        if model.weights.any()
        else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null, empty and blank texts form one group."""
    return remove_near_duplicates(docs, shingle_words=3, most_bits=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return remove_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including null, meets its target word count."""
    packed_df = pack_columns(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    mixed_df = mix_sources(
        packed_df, cyclic_weights(docs, queries.SOURCE_WEIGHTS), word_count("row.text")
    )
    return unpack_columns(repeat_copies(mixed_df))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, in random order. Duplicate rows get consecutive slots."""
    return assign_shards(
        docs, queries.SHARD_TREE, order=[random_key("training order", "doc_id", "text")]
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order. Each writes a Parquet table named after the stage, which the next stage reads."""
    job_output = JobOutput(spark, output)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = job_output.table(name, stage(spark, docs, sf_dir))
    return docs
