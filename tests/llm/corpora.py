"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.workspace import create_literal_df, materialize

Doc = tuple[int | None, str | None, str | None]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """
    row doc variant size priority draw count hash start end group fingerprint score spans shard slot position first
    order origin copies target whole kept removed runs tokens template item width _range _row _leader _salt""".split()

_SYLLABLES = "ka lo mi ren tu sa vé or ni ß pa el".split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Return documents covering nulls in every column; empty, blank and very long texts; and duplicate texts, rows and IDs."""
    return [
        *((i, make_random_text(i, 20 + 7 * i), "abc"[i % 3]) for i in range(30)),
        (30, None, "a"),
        (31, "", None),
        (32, " \t\r\n\x0b\x0c ", "b"),
        (33, "One", "b"),
        (34, "two WORDS", None),
        (
            35,
            "ÉCOLE no  break 　\n\n 漢字 😀\x00 it's  <|endoftext|> END START\u0085 x ",
            "é",
        ),
        (36, make_random_text(36, 40_000), "a"),
        (37, make_random_text(5, 55), "c"),
        (38, make_random_text(38, 60), "c"),
        (38, make_random_text(38, 60), "c"),
        (39, make_random_text(39, 50), "a"),
        (39, make_random_text(40, 50), "b"),
        (None, make_random_text(41, 45), "a"),
        (None, None, None),
        (-5, "a" * 3000, ""),
        (2**62, "ab " * 400, "B"),
    ]


def make_corpus(spark: SparkSession, docs: list[Doc], partitions: int = 3) -> DataFrame:
    """Create a checkpointed DataFrame from the documents."""
    return materialize(
        create_literal_df(
            spark, docs, "doc_id bigint, text string, source string"
        ).repartition(partitions)
    )


def make_corpus_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a corpus from the texts, with sequential document IDs starting at 0."""
    return make_corpus(spark, [(i, text, "a") for i, text in enumerate(texts)])


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or need quoting. Each holds its name as a literal."""
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def assert_extra_columns_preserved(result: DataFrame, *overwritten_cols: str) -> None:
    """Assert that the columns from ``with_conflicting_columns`` are unchanged, except for ``overwritten_cols``."""
    assert len(set(result.columns)) == len(result.columns)
    extra_cols = [
        name for name in (*CONFLICTING_COLUMNS, "a.b") if name not in overwritten_cols
    ]
    assert [
        list(row)
        for row in result.select(*(f"`{name}`" for name in extra_cols))
        .distinct()
        .collect()
    ] == [extra_cols]


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, frame.select(*columns or ["*"]).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
