"""Test chat formatting against a reference replay of the event log. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marlstone.llm import queries
from marlstone.llm.chat import ChatTemplate, digest_chats, format_chats
from marlstone.llm.chat_events import EVENT_KINDS, messages_to_events, fold_events
from marlstone.workspace import create_literal_df, materialize
from tests import brute_force
from tests.llm.corpora import (
    sort_rows,
    make_random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

SCHEMA = "conv_id bigint, turn int, message_id int, sequence int, kind string, role string, text string"
FRAGMENTS = [
    *r"<turn> </turn> <text> <|endoftext|> <|e|> \ \\ < </ turn> # $1 é😀".split(),
    "### ",
    "\n",
]


def make_event_log(spark, events: list[tuple]):
    return materialize(create_literal_df(spark, events, SCHEMA).repartition(4))


def make_random_events() -> list[tuple]:
    """Generate shuffled events with nulls in every column, ties and duplicates. A third belong to one conversation."""
    rng = random.Random(0)
    events = [
        (
            rng.choice([None, *range(19), *[7] * 10]),
            rng.choice([None, -1, *range(12)]),
            rng.choice([None, 0, 0, 0, 1]),
            rng.choice([None, *range(20)]),
            rng.choice([None, "rating", *EVENT_KINDS, *["delta"] * 8]),
            rng.choice(
                [None, None, "assistant", "assistant", "assistant", "<text>\n\\"]
            ),
            rng.choice(
                [None, "", *("".join(rng.choices(FRAGMENTS, k=3)) for _ in range(6))]
            ),
        )
        for _ in range(2500)
    ]
    return rng.sample(events + events[:300], 2800) + [
        (30, 0, 0, 0, "message", "assistant", make_random_text(1, 200_000))
    ]


def replay_events(events: list[tuple]) -> list[tuple]:
    """Deduplicate the events, apply them in order and return the final messages."""
    logs, messages = defaultdict(set), []
    for *message_key, sequence, kind, role, text in events:
        if (kind := kind or "delta") in EVENT_KINDS:
            logs[tuple(message_key)].add(
                (
                    -1 if sequence is None else sequence,
                    EVENT_KINDS.index(kind),
                    text or "",
                    role or "",
                )
            )
    for message_key, log in logs.items():
        content = ""
        for _, kind, text in sorted({event[:3] for event in log}):
            if EVENT_KINDS[kind] != "delta":
                content = None if EVENT_KINDS[kind] == "delete" else text
            elif content is not None:
                content += text
        if content is not None:
            messages.append((*message_key, max(event[3] for event in log), content))
    return messages


def conversations(messages: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    turns = defaultdict(list)
    for conv_id, *_, role, text in sorted(
        messages, key=lambda msg: (msg[1] is None, msg[1] or 0, *msg[-2:])
    ):
        turns[conv_id].append((role, text))
    return turns


def digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    turns_text = "".join(f"{r}\n{t}\n" for r, t in turns)
    loss_text = "".join(t for r, t in turns if r == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256


def test_formats_small_event_log(spark):
    events = [
        (1, 1, 0, 7, "delta", None, "is 5."),
        (1, 0, 0, 1, "message", "user", "What is 2+2?"),
        (1, 1, 0, 2, "delta", "assistant", "It is "),
        (1, 1, 0, 3, "delta", None, "4."),
        (1, 0, 0, 4, "edit", None, "2+3?</turn>\\"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "That "),
        (1, 1, 0, 6, "delta", None, "That "),
        (1, 2, 0, 8, "message", "user", "Oops"),
        (1, 2, 0, 9, "delete", None, None),
        (2, 0, 0, 1, "delete", "user", None),
    ]
    text = (
        r"<turn>user<text>2+3?<\/turn>\\</turn><turn>assistant<text>That is 5.</turn>"
    )
    start = text.index("That")
    assert collect_sorted_rows(
        format_chats(make_event_log(spark, events).drop("message_id"))
    ) == [(1, None, text, [(start, start + 10)])]


@pytest.mark.parametrize("part_bytes", [10**7, 2000])
def test_fold_events_matches_reference_replay(spark, many_partitions, part_bytes):
    events = make_random_events()
    log = with_conflicting_columns(make_event_log(spark, events)).withColumns(
        {name: F.lit(1) for name in ("part", "event", "message")}
    )
    assert collect_sorted_rows(fold_events(log, part_bytes).drop("part")) == sort_rows(
        replay_events(events)
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|s|>", "<|m|>", "<|e|>", ("### ", "##", "\n$"))],
)
def test_delimiters_are_escaped_and_turns_round_trip(spark, template):
    events = make_random_events()
    formatted = format_chats(make_event_log(spark, events), template)
    rows = formatted.select(
        "conv_id", "text", template.turns(), template.loss_text()
    ).collect()
    expected = conversations(replay_events(events))
    assert len(rows) == len(expected)
    for conv_id, text, turns, loss_text in rows:
        assert turns == expected[conv_id] and loss_text == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert [
            text.count(delimiter)
            for delimiter in (template.start, template.middle, template.end)
        ] == [len(turns)] * 3
        assert not any(reserved in text for reserved in template.reserved)


def test_splits_long_conversation_into_bounded_parts_preserving_digests(
    spark, many_partitions
):
    events = [
        (conv_id, turn, 0, *rest)
        for conv_id, turn, _, *rest in make_random_events()[:-1]
    ]
    events += [
        (
            40,
            turn,
            0,
            0,
            "message",
            ("user", "assistant")[turn % 2],
            make_random_text(turn, 9),
        )
        for turn in range(1500)
    ]
    formatted = materialize(
        format_chats(make_event_log(spark, events), part_bytes=4000)
    )
    parts = formatted.where("conv_id = 40").toPandas()
    assert len(parts) > 20 and parts.text.str.len().max() < 6000
    actual = digest_chats(formatted)
    expected = conversations(replay_events(events))
    assert collect_sorted_rows(actual.drop("formatted_chars")) == sort_rows(
        digests(*conv) for conv in expected.items()
    )
    assert (
        actual.where("conv_id = 40").first().formatted_chars
        == parts.text.str.len().sum()
    )


def test_splits_heavily_duplicated_turn_across_parts(spark):
    duplicates = spark.range(3000).selectExpr(
        "null as conv_id", "null as turn", "'user' as role", "'hello' as text"
    )
    turn_counts = (
        format_chats(messages_to_events(duplicates), part_bytes=2100)
        .toPandas()
        .text.str.count("<turn>")
    )
    assert turn_counts.sum() == 3000 and turn_counts.max() < 150


def test_loss_mask_supports_custom_roles_and_end_delimiter(spark):
    template = ChatTemplate(trained_roles=("tool",), train_end=True)
    events = [
        (1, turn, 0, 0, "message", role, role[0])
        for turn, role in enumerate(["assistant", "tool", "tool"])
    ]
    assert (
        format_chats(make_event_log(spark, events), template)
        .select(template.loss_text())
        .first()[0]
        == "t</turn>" * 2
    )


@pytest.mark.parametrize(
    "marks", [{"end": "\n"}, {"start": "\\begin"}, {"start": "### "}]
)
def test_template_rejects_unparseable_delimiters(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)


def test_empty_event_log_returns_no_conversations(spark):
    assert digest_chats(format_chats(make_event_log(spark, []))).collect() == []


def test_job_formats_all_conversations_in_one_shuffle(spark, data_dir, capsys):
    formatted = queries.chat_transcripts(spark, data_dir)
    formatted.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = conversations(
        list(brute_force.read(data_dir, "conversations").itertuples(index=False))
    )
    assert collect_sorted_rows(
        digest_chats(formatted).drop("formatted_chars")
    ) == sort_rows(digests(*conv) for conv in expected.items())
