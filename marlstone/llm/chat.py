"""Format conversations as training text with a loss mask, using a reversible chat template."""

import hashlib
import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlstone.functions.arrays import optimization_barrier
from marlstone.llm.chat_events import PART_BYTES, fold_events, turn_order
from marlstone.llm.documents import map_records

_DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, loss_chars bigint, formatted_chars bigint,
    turns_sha256 string, loss_sha256 string"""


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``middle``, text and ``end``.

    Roles and texts are escaped by inserting a backslash after each backslash and after the first character of each
    delimiter or ``reserved`` string. A tokenizer therefore cannot mistake content for a special token, and unescaping
    restores the original. The loss mask covers the texts of ``trained_roles`` and, with ``train_end``, their end
    delimiters.
    """

    start: str = "<turn>"
    middle: str = "<text>"
    end: str = "</turn>"
    reserved: Sequence[str] = ("<|endoftext|>",)
    trained_roles: Sequence[str] = ("assistant",)
    train_end: bool = False

    def __post_init__(self):
        special_tokens = self._controls
        if any(len(token) < 2 or "\\" in token for token in special_tokens):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        # Otherwise the end of a text and the following delimiter could combine to form another delimiter.
        if any(
            delimiter[0] in other[1:]
            for delimiter, other in itertools.product(special_tokens[:3], repeat=2)
        ):
            raise ValueError(
                "The first character of a mark must not occur later in any mark."
            )

    @property
    def _controls(self) -> list[str]:
        return [self.start, self.middle, self.end, *self.reserved]

    def escape(self, text: Column | str) -> Column:
        """Escape backslashes and special tokens in the text."""
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self._controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, messages_df: DataFrame) -> DataFrame:
        """Render final messages as one row per ``conv_id`` and ``part``, with ``text`` and ``loss_spans`` columns.

        Each span has a ``start`` and an exclusive ``end``, as code point offsets into the row's text. Within a part,
        messages are ordered by turn (nulls last), then by role and text.
        """
        header = F.concat(F.lit(self.start), self.escape("role"), F.lit(self.middle))
        segments_df = messages_df.withColumns(
            {"header": header, "body": F.concat(self.escape("text"), F.lit(self.end))}
        )
        window = Window.partitionBy("conv_id", "part").orderBy(
            turn_order(), "role", "text"
        )
        end_offset = F.sum(F.length("header") + F.length("body")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        excluded_chars = 0 if self.train_end else len(self.end)
        span = F.struct(
            (F.col("end") - F.length("body")).alias("start"),
            (F.col("end") - excluded_chars).alias("end"),
        )
        turns = F.sort_array(
            F.collect_list(F.struct("end", F.concat("header", "body").alias("text")))
        )
        spans = F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*self.trained_roles), span))
        )
        by_part = segments_df.withColumn("end", end_offset).groupBy("conv_id", "part")
        return by_part.agg(
            F.array_join(turns["text"], "").alias("text"), spans.alias("loss_spans")
        )

    def turns(self, text: Column | str = "text") -> Column:
        """Parse rendered text into an array with the ``role`` and ``text`` of each turn."""
        pattern = F.lit(
            "(?s)" + "(.*?)".join(map(re.escape, (self.start, self.middle, self.end)))
        )

        def unescape_turn(role: Column, content: Column) -> Column:
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(content).alias("text")
            )

        return F.zip_with(
            F.regexp_extract_all(text, pattern, 1),
            F.regexp_extract_all(text, pattern, 2),
            unescape_turn,
        )

    def loss_text(
        self, text: Column | str = "text", spans: Column | str = "loss_spans"
    ) -> Column:
        """Return the text covered by the loss mask, concatenated and unescaped."""
        span_texts = F.transform(
            spans,
            lambda span: F.substring(
                text, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(span_texts, ""))


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Reconstruct messages from an event log and render them in one shuffle. See ``fold_events`` for edge cases.

    Concatenating a long conversation's parts in ascending order gives its full text. A conversation whose messages
    were all deleted produces no row.
    """
    return template.render(fold_events(events_df, part_bytes))


def digest_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one row of counts and checksums per formatted conversation, for validation against the source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_sha256``
    hashes the ``loss_chars`` characters in the loss mask. Unsplit conversations are hashed before the shuffle. The
    parts of a split conversation are streamed in order through one task, because partial SHA-256 hashes cannot be merged.
    """
    parsed_df = formatted_df.withColumn(
        "turns", optimization_barrier(template.turns())
    ).withColumn("loss", optimization_barrier(template.loss_text()))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )

    def hash_if_unsplit(text: Column) -> Column:
        return F.when(F.col("part").isNull(), F.unhex(F.sha2(text, 256))).otherwise(
            text.cast("binary")
        )

    parts_df = parsed_df.select(
        "conv_id",
        "part",
        F.array(F.size("turns"), F.length("loss"), F.length("text")).alias("sizes"),
        F.array(
            hash_if_unsplit(F.array_join(lines, "")), hash_if_unsplit(F.col("loss"))
        ).alias("contents"),
    )
    digests_df = map_records(
        parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _digest_conversations,
        _DIGEST_SCHEMA,
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _digest_conversations(parts: Iterator[dict]) -> Iterator[tuple]:
    return itertools.starmap(
        _digest_conversation, itertools.groupby(parts, lambda part: part["conv_id"])
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    sizes, hashers = [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
    for part in parts:
        if part["part"] is None:
            return (
                conv_id,
                *part["sizes"],
                *(digest.hex() for digest in part["contents"]),
            )
        sizes = [acc + size for acc, size in zip(sizes, part["sizes"], strict=True)]
        for hasher, content in zip(hashers, part["contents"], strict=True):
            hasher.update(content)
    return conv_id, *sizes, *(hasher.hexdigest() for hasher in hashers)
