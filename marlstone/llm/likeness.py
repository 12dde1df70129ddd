"""Fingerprint similarity of each document to the next document and to an edited version of itself."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal
from marlstone.llm.documents import text_or_empty
from marlstone.llm.minhash import MinHasher, to_hex
from marlstone.operators.ordering import with_row_number
from marlstone.workspace import get_shuffle_partitions


def with_next_row(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the next row by ``doc_id``, wrapping around after the last row.

    Rows are range-partitioned by id, and each range also gets a copy of the first rows of the next range. This needs
    only one shuffle and avoids a global window. Null ids sort last, and duplicate ids are ordered by text.
    """
    sort_key = F.coalesce("doc_id", F.lit(2**63 - 1))
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    ranked_ids = with_row_number(
        docs.select(sort_key.alias("key")).distinct(),
        ["key"],
        "place",
        first=0,
        size="ids",
    )
    lower_bounds = sorted(
        row.key
        for row in ranked_ids.filter(
            F.col("place") % F.ceil(F.col("ids") / num_partitions) == 0
        ).collect()
    )
    bounds_array = array_literal(lower_bounds, "array<bigint>")

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step) <= sort_key, index + step
        ).otherwise(index)

    steps = array_literal(
        (1 << bit for bit in reversed(range(num_partitions.bit_length()))), "array<int>"
    )
    range_index = F.aggregate(steps, F.lit(0), binary_search_step)
    is_copy = F.explode(
        F.when(F.get(bounds_array, "home") == sort_key, F.lit([False, True])).otherwise(
            F.lit([False])
        )
    )
    range_window = Window.partitionBy("range").orderBy("is_copy", sort_key, "text")
    return (
        docs.withColumn("home", range_index)
        .withColumn("is_copy", is_copy)
        .withColumn(
            "range",
            F.pmod(
                F.col("home") - F.col("is_copy").cast("int"),
                F.lit(max(len(lower_bounds), 1)),
            ),
        )
        .repartitionById(num_partitions, "range")
        .withColumn("next", F.lead(F.struct(*columns)).over(range_window))
        .filter(~F.col("is_copy"))
        .select(*docs.columns, "next")
    )


def compare_fingerprints(
    docs: DataFrame,
    edit: Callable[[Column, Column], Column],
    hasher: MinHasher = MinHasher(),
) -> DataFrame:
    """Return each document's fingerprint and its similarity to the next document and to its own edited text.

    ``edit`` builds the edited text from the current and next texts. The two scores show how much an edit changes a
    fingerprint, with unrelated text as a baseline. Null text is treated as empty, and other columns are ignored.
    """
    fingerprinted = docs.select(
        "doc_id", text_or_empty().alias("text"), hasher.fingerprint("text").alias("own")
    )
    edited = with_next_row(fingerprinted, ["text", "own"]).withColumn(
        "edited_text", edit(F.col("text"), F.col("next.text"))
    )
    return edited.withColumn("edited", hasher.fingerprint("edited_text")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        to_hex("own").alias("fingerprint"),
        to_hex("edited").alias("edited_fingerprint"),
        hasher.similarity("own", "edited").alias("near_edited"),
        hasher.similarity("own", "next.own").alias("near_next"),
    )
