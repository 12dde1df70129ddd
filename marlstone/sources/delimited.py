"""Readers and writers for delimited files (CSV and TSV)."""

import csv
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from marlstone.functions.arrays import optimization_barrier, to_sparse
from marlstone.functions.scalars import cast_if_matches
from marlstone.operators.reshaping import union_tables
from marlstone.sources.records import read_records
from marlstone.workspace import collect_bounded

# Quotes are escaped by doubling, as in RFC 4180. There is no other escape character.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An explicit line separator for our own files stops the parser from normalizing carriage returns inside values.
_LINE_SEPARATOR = "\n"

# Most readers cannot split a multiline CSV file, so file size limits read parallelism.
ROWS_PER_FILE = 1_000_000

# Missing-value markers commonly written by spreadsheets and statistics packages.
NULL_MARKERS = (
    *("", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null"),
    *("NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Candidate types for schema inference in priority order, each with the regex its values must match.
_TYPE_INFERENCE_PATTERNS = {
    "int": ".*",
    "bigint": ".*",
    "double": ".*[^dDfF]",
    "boolean": "(?i:true|false)",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2}.*",
}
_MAX_HEADER_VARIANTS = 100

# The columns of a wide document file that are not term weights.
ID_COLUMN = "ID"
LABEL_COLUMN = "label"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls are written as empty fields and empty strings are quoted."""
    writer = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.options(**_DIALECT).csv(path, lineSep=_LINE_SEPARATOR)


def _strict_options() -> dict:
    # Spark reads empty strings as null by default. With a sentinel that matches no value, only empty fields are null.
    return _DIALECT | {"nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = True,
    null_markers: Sequence[str] = (),
    verbatim: Sequence[str] = (),
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read multiline CSV files with headers, splitting large files across tasks.

    Without a schema, types are inferred from all rows, or left as strings if ``infer_types`` is false. Empty fields are
    null, as are values in ``null_markers`` unless the column is listed in ``verbatim``. All headers must match the
    schema, and a malformed record or value fails the read.
    """
    records = read_records(spark, path, sep, encoding)
    raw_headers = collect_bounded(
        records.headers.distinct(), _MAX_HEADER_VARIANTS, "different headers"
    )
    headers = list(csv.reader((header for (header,) in raw_headers), delimiter=sep))
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not target_schema and not headers:
        raise ValueError(f"{path} has no header to take the columns from.")
    names = target_schema.names if target_schema else headers[0]
    if mismatched := [
        header
        for header in headers
        if list(map(str.lower, header)) != list(map(str.lower, names))
    ]:
        raise ValueError(
            f"A file in {path} has the header {mismatched[0]}, not {names}."
        )

    def extract_field(name: str) -> Column:
        field = F.col("fields")[name]
        return F.when(
            ~field.isin([] if name in verbatim else list(null_markers)), field
        ).alias(name)

    string_schema = StructType([StructField(name, StringType()) for name in names])
    parsed = optimization_barrier(
        F.from_csv("record", string_schema.toDDL(), _strict_options() | {"sep": sep})
    )
    raw_df = records.rows.select(parsed.alias("fields")).select(
        *map(extract_field, names)
    )
    return raw_df.select(
        *map(
            _cast_field,
            target_schema or (_infer_schema(raw_df) if infer_types else string_schema),
        )
    )


def read_marked_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    null_markers: Sequence[str] = NULL_MARKERS,
    **options,
) -> DataFrame:
    """Call ``read_csv`` with an explicit schema, treating common missing-value markers as null."""
    return read_csv(spark, path, schema, null_markers=null_markers, **options)


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(_quote_identifier(field.name))
    error = F.raise_error(F.concat(F.lit(f"Malformed {field.name}: "), raw_value))
    value = F.when(
        raw_value.isNotNull(), F.coalesce(raw_value.try_cast(field.dataType), error)
    )
    # Convert NaN to null so that missing numbers are always null.
    return (
        F.when(~F.isnan(value), value)
        if isinstance(field.dataType, FractionalType)
        else value
    ).alias(field.name)


def _infer_schema(raw_df: DataFrame) -> StructType:
    def infer_column_type(col: Column) -> Column:
        candidates = (
            F.when(
                (F.count(col) > 0)
                & (F.count(cast_if_matches(col, pattern, data_type)) == F.count(col)),
                data_type,
            )
            for data_type, pattern in _TYPE_INFERENCE_PATTERNS.items()
        )
        return F.coalesce(*candidates, F.lit("string"))

    names = list(map(_quote_identifier, raw_df.columns))
    types = raw_df.agg(*(infer_column_type(F.col(name)) for name in names)).first()
    return StructType.fromDDL(
        ", ".join(
            f"{name} {data_type}" for name, data_type in zip(names, types, strict=True)
        )
    )


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv`` losslessly. Each file is small enough for a single task."""
    reader = spark.read.options(
        **_strict_options(), multiLine=True, enforceSchema=False
    )
    return reader.csv(path, schema=schema, lineSep=_LINE_SEPARATOR)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless tab-separated files without quoting. A malformed line fails the read."""
    return spark.read.csv(path, schema=schema, sep="\t", quote="", mode="FAILFAST")


def read_wide_documents(
    spark: SparkSession, training_path: str, scoring_path: str
) -> DataFrame:
    """Union training and scoring CSV files with one column per term into sparse rows tagged with their ``origin``.

    Term IDs follow the order of the training header. Scoring columns are matched by name.
    """
    paths = {"training": training_path, "scoring": scoring_path}
    headers = {
        origin: spark.read.csv(path, header=True).columns
        for origin, path in paths.items()
    }
    terms = {
        origin: [c for c in header if c not in (ID_COLUMN, LABEL_COLUMN)]
        for origin, header in headers.items()
    }
    if unmatched := set(terms["training"]) ^ set(terms["scoring"]):
        raise ValueError(
            f"Term columns that only one set of files has: {sorted(unmatched)}"
        )
    weights = F.expr(f"array({', '.join(map(_quote_identifier, terms['training']))})")
    types = {ID_COLUMN: "bigint", LABEL_COLUMN: "int"}

    def read_documents(origin: str) -> DataFrame:
        schema = ", ".join(
            f"{_quote_identifier(name)} {types.get(name, 'double')}"
            for name in headers[origin]
        )
        wide_df = spark.read.csv(
            paths[origin],
            schema=schema,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        label = F.col(LABEL_COLUMN) if origin == "training" else F.lit(None).cast("int")
        return wide_df.select(F.col(ID_COLUMN), label, to_sparse(weights)).toDF(
            "doc_id", "class_label", "terms"
        )

    return union_tables({origin: read_documents(origin) for origin in paths}, "origin")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
