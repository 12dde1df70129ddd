"""Text ingestion jobs. Each reads its file kind from the ``landed_lines`` table, or the text files at ``files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.sources.lines import (
    is_well_formed,
    parse_markers,
    parse_ratings,
    parse_word_vectors,
    read_lines,
)
from marlstone.sources.outputs import JobOutput
from marlstone.sources.tables import EMBEDDING_SIZE, read_table


def landed_lines(
    spark: SparkSession, data_dir: str, file_kind: str, files: str | None = None
) -> DataFrame:
    """Read numbered lines from ``files`` if given, otherwise from ``landed_lines`` filtered by ``file_kind``."""
    if files:
        return read_lines(spark, files)
    return (
        read_table(spark, data_dir, "landed_lines")
        .filter(F.col("file_kind") == file_kind)
        .drop("file_kind")
    )


def map_marker_extraction(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Parse web-map script files into a table of marker ids with latitude and longitude."""
    return parse_markers(landed_lines(spark, data_dir, "map", files))


def rating_file_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load tab-separated rating files into the ``ratings`` table, writing malformed lines to ``rejected``."""
    parsed = parse_ratings(landed_lines(spark, data_dir, "ratings", files))
    job_output = JobOutput(spark, output)
    job_output.table(
        "ratings",
        parsed.filter(is_well_formed()).select(
            "user_id", "item_id", "rating", "rated_at"
        ),
    )
    job_output.table(
        "rejected",
        parsed.filter(~is_well_formed()).select(
            "file_id", "line_no", "line_text", "outcome"
        ),
    )
    return parsed.drop("line_text")


def word_vector_file_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
    dimensions: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Load plain or gzipped word vector files into the ``word_vectors`` table, flagging alphabetic words."""
    parsed = parse_word_vectors(
        landed_lines(spark, data_dir, "vectors", files), dimensions
    )
    valid_vectors = parsed.filter(is_well_formed()).select(
        "word", "is_alphabetic", "embedding"
    )
    JobOutput(spark, output).table("word_vectors", valid_vectors)
    return parsed


JOBS = (map_marker_extraction, rating_file_load, word_vector_file_load)
