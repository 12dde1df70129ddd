"""Reconstruct the final messages of conversations from an event log.

An event has a ``conv_id``, the ``turn`` of its message, a ``sequence`` number, a ``kind``, a ``text`` and a nullable
``role``. If a turn can have several messages, an integer ``message_id`` distinguishes them. The event kinds are:

- 'delta' appends its text to the message, like a streamed chunk.
- 'message' and 'edit' overwrite the message text.
- 'regenerate' discards the current response. The new one starts with the event's text, and later deltas append to it.
- 'delete' removes the message. Late deltas do not restore it, but an edit or a regeneration does.

An event affects only its own message. A client that drops the turns after an edit must log their deletion.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlstone.llm.documents import text_or_empty
from marlstone.operators.joins import lookup_join
from marlstone.operators.ordering import with_running_totals
from marlstone.workspace import materialize

# Events with the same sequence number are applied in this order.
EVENT_KINDS = ("message", "edit", "regenerate", "delete", "delta")

PART_BYTES = 1 << 19

_DELETE = EVENT_KINDS.index("delete")
_DELTA = EVENT_KINDS.index("delta")
_EVENT_BYTES = 16
_MIN_LONG = -(2**63)
_PACKED_SCHEMA = """
    conv_id bigint, part bigint, turn bigint, message_id bigint, role string, restart bigint,
    sequence array<bigint>, kind array<tinyint>, text array<string>"""


def messages_to_events(messages_df: DataFrame) -> DataFrame:
    """Convert a table of complete messages to an event log. Each row is a separate message, even within one turn."""
    event_cols = {
        "message_id": F.monotonically_increasing_id(),
        "sequence": F.lit(0),
        "kind": F.lit("message"),
    }
    return messages_df.select("conv_id", "turn", "role", "text").withColumns(event_cols)


def fold_events(events_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Reduce events to final messages: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Text is shuffled once, by conversation, so the output is already partitioned for rendering. A conversation whose log
    exceeds ``part_bytes`` is split at message boundaries into ascending parts of about that size, which are processed
    in parallel. ``part`` is null for unsplit conversations.

    Duplicate events are applied once. Null text is treated as empty, a null kind as a delta, and a null sequence sorts
    first. Unknown event kinds, such as ratings, are ignored. Null ids and turns are valid key values. A message takes
    its role from its events: the maximum by code point if they conflict, or an empty string if none has one. Other
    columns are ignored. Empty input produces empty output.
    """
    log_df = _assign_parts(_filter_known_events(events_df), part_bytes)
    packed_df = log_df.mapInArrow(_pack_events, _PACKED_SCHEMA)
    active_events = F.filter(
        F.arrays_zip("sequence", "kind", "text"),
        lambda event: event["sequence"] >= F.col("restart"),
    )
    keys = ["conv_id", "part", "turn", "message_id"]
    event = F.col("event")
    partitioned_df = packed_df.select(
        *keys, "role", active_events.alias("events")
    ).repartition("conv_id", "part")

    later_events_window = (
        Window.partitionBy(*keys)
        .orderBy(event.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_superseded = F.count_if(event["kind"] != _DELTA).over(later_events_window) > 0
    return (
        partitioned_df.select(*keys, "role", F.explode_outer("events").alias("event"))
        .withColumn("event", F.when(~is_superseded, event))
        .groupBy(*keys)
        .agg(
            F.max("role").alias("role"),
            F.sort_array(F.collect_set(event)).alias("events"),
        )
        .filter(F.col("events")[0]["kind"] != _DELETE)
        .select(*keys, "role", F.array_join("events.text", "").alias("text"))
    )


def turn_order() -> Column:
    """Return a sort key that orders messages by turn, nulls last."""
    return F.struct(F.col("turn").isNull().alias("is_null"), "turn")


def _filter_known_events(events_df: DataFrame) -> DataFrame:
    kind_index = (
        F.array_position(F.lit(list(EVENT_KINDS)), F.coalesce("kind", F.lit("delta")))
        - 1
    )
    normalized_df = events_df.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        (F.col("message_id") if "message_id" in events_df.columns else F.lit(0))
        .cast("long")
        .alias("message_id"),
        text_or_empty("role").alias("role"),
        F.coalesce(F.col("sequence").cast("long"), F.lit(_MIN_LONG)).alias("sequence"),
        kind_index.cast("tinyint").alias("kind"),
        text_or_empty().alias("text"),
    )
    restart_sequence = F.when(F.col("kind") != _DELTA, F.col("sequence")).otherwise(
        _MIN_LONG
    )
    return normalized_df.filter("kind >= 0").withColumn("restart", restart_sequence)


def _assign_parts(log_df: DataFrame, part_bytes: int) -> DataFrame:
    # Wrap the join keys in structs to make the joins null-safe.
    keyed_df = log_df.withColumns(
        {"conversation": F.struct("conv_id"), "place": turn_order()}
    )
    size = F.sum(F.octet_length("text") + _EVENT_BYTES).alias("bytes")
    keys = ["conversation", "place"]
    oversized_df = materialize(
        keyed_df.groupBy("conversation")
        .agg(size)
        .filter(F.col("bytes") > part_bytes)
        .drop("bytes")
    )
    if oversized_df.isEmpty():
        return log_df.withColumn("part", F.lit(None).cast("long"))
    turn_sizes_df = materialize(
        lookup_join(keyed_df, oversized_df, ["conversation"], "left_semi")
        .groupBy(*keys)
        .agg(size)
    )
    running_totals_df = materialize(
        with_running_totals(turn_sizes_df, ["conversation"], ["place"], ["bytes"])
    )
    # If a turn spans several parts, hash-partition its messages across them.
    first_part, num_parts = (
        F.expr(f"({size}) div {part_bytes}")
        for size in ("running_bytes - bytes", "bytes")
    )
    part = first_part + F.pmod(
        F.xxhash64("message_id"), F.greatest(num_parts, F.lit(1))
    )
    return lookup_join(keyed_df, running_totals_df, keys).select(
        *log_df.columns, part.alias("part")
    )


def _pack_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per message, to avoid shuffling the keys with every small delta."""
    keys = ["conv_id", "part", "turn", "message_id"]
    aggregations = {
        "role": "max",
        "restart": "max",
        "sequence": "list",
        "kind": "list",
        "text": "list",
    }
    for batch in batches:
        messages = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate(list(aggregations.items()))
        )
        yield from messages.rename_columns(
            {f"{name}_{func}": name for name, func in aggregations.items()}
        ).to_batches()
