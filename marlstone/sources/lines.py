"""Read raw text files as numbered lines and parse them into typed rows.

Each line is a row of ``file_id``, ``line_no`` (1-based) and ``line_text``. Parsers never fail on a malformed line:
each line gets an ``outcome`` of 'loaded', 'field_count' or 'bad_value'.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marlstone.functions.scalars import matches
from marlstone.functions.text import is_alphabetic
from marlstone.operators.joins import lookup_join
from marlstone.workspace import materialize

# Matches a marker statement in a Leaflet map script, capturing its ID, latitude and longitude.
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_MARKER_PATTERN = rf"var marker_([0-9a-f]+) = L\.marker\(\[({_DECIMAL_PATTERN}), ({_DECIMAL_PATTERN})\]"

# The fields of a rating line in order, each with its validation regex and data type.
_RATING_FIELDS = {
    "user_id": ("[0-9]{1,18}", "bigint"),
    "item_id": ("[0-9]{1,18}", "bigint"),
    "rating": (r"(?:[0-9](?:\.[0-9]+)?)?", "double"),
    "rated_at": ("[0-9]{0,18}", "bigint"),
}

_VECTOR_ENTRY_PATTERN = rf"{_DECIMAL_PATTERN}(?:[eE][-+]?[0-9]+)?"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped text files as numbered lines. ``file_id`` is a hash of the file path.

    Large files are read in multiple splits. Lines are counted per split, and only those counts are
    sorted per file, so no task has to process a whole file.
    """
    lines = materialize(
        spark.read.text(path).select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_no"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = (
        lines.groupBy("file_id", "split_start")
        .agg(F.count("*").alias("lines"), F.max("read_no").alias("last_read_no"))
        .select(
            "file_id",
            "split_start",
            (cumulative_lines - F.col("last_read_no")).alias("offset"),
        )
    )
    with_offsets = lookup_join(
        lines, materialize(offsets), ["file_id", "split_start"], "inner"
    )
    return with_offsets.select(
        "file_id", (F.col("read_no") + F.col("offset")).alias("line_no"), "line_text"
    )


def is_well_formed() -> Column:
    """Return a predicate that is true for successfully parsed lines."""
    return F.col("outcome") == "loaded"


def _with_parse_outcome(
    lines: DataFrame, separator: str, field_count: int, line_pattern: str
) -> DataFrame:
    outcome = (
        F.when(F.size("fields") != field_count, "field_count")
        .when(matches(F.col("line_text"), line_pattern), "loaded")
        .otherwise("bad_value")
    )
    non_empty = lines.filter(F.col("line_text") != "")
    return non_empty.withColumn("fields", F.split("line_text", separator)).withColumn(
        "outcome", outcome
    )


def parse_markers(lines: DataFrame) -> DataFrame:
    """Extract one row per marker statement from Leaflet script lines, with its ID and signed coordinates."""
    statements = F.regexp_extract_all("line_text", F.lit(_MARKER_PATTERN), 0)
    return lines.select(
        "file_id", "line_no", F.posexplode(statements).alias("position", "statement")
    ).select(
        "file_id",
        "line_no",
        (F.col("position") + 1).alias("occurrence"),
        F.regexp_extract("statement", _MARKER_PATTERN, 1).alias("marker_id"),
        F.regexp_extract("statement", _MARKER_PATTERN, 2)
        .cast("double")
        .alias("latitude"),
        F.regexp_extract("statement", _MARKER_PATTERN, 3)
        .cast("double")
        .alias("longitude"),
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines as tab-separated ratings. Empty fields and all fields of a rejected line are null."""
    pattern = r"\t".join(field_pattern for field_pattern, _ in _RATING_FIELDS.values())
    value_cols = (
        F.when(is_well_formed(), F.get("fields", i).try_cast(data_type)).alias(name)
        for i, (name, (_, data_type)) in enumerate(_RATING_FIELDS.items())
    )
    validated = _with_parse_outcome(lines, "\t", len(_RATING_FIELDS), pattern)
    return validated.select("file_id", "line_no", "line_text", "outcome", *value_cols)


def parse_word_vectors(lines: DataFrame, dimensions: int) -> DataFrame:
    """Parse each non-empty line after the file header as a word followed by its space-separated embedding values."""
    pattern = f"[^ ]*(?: {_VECTOR_ENTRY_PATTERN}){{{dimensions}}}"
    word = F.col("fields")[0]
    return _with_parse_outcome(
        lines.filter(F.col("line_no") > 1), " ", dimensions + 1, pattern
    ).select(
        "file_id",
        "line_no",
        word.alias("word"),
        is_alphabetic(word).alias("is_alphabetic"),
        "outcome",
        F.when(
            is_well_formed(), F.slice("fields", 2, dimensions).try_cast("array<float>")
        ).alias("embedding"),
    )
