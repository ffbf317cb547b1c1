"""Tests for building chat training examples, using synthetic conversations."""

import hashlib
from random import Random

from pyspark.sql import functions as F

from queuecast.llm.chat import (
    MAX_TURNS_WITHOUT_SHUFFLE,
    expand_prefix_targets,
    parse_turns,
    trainable_text,
)
from queuecast.llm.queries import chat_example_digests
from tests.helpers import get_physical_plan, session_settings, values
from tests.llm.corpus import generate_text, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_an_example_with_only_that_reply_trainable(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "😀!"),
        ("user", "</turn>"),
        ("assistant", "No"),
        ("user", "Bye"),
    ]
    turns_df = table(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)][::-1], TURN_SCHEMA
    )
    first = "<turn>user\nHi</turn>\n<turn>assistant\n😀!</turn>\n"
    second = first + "<turn>user\n<\\/turn></turn>\n<turn>assistant\nNo</turn>\n"
    assert sorted(values(expand_prefix_targets(turns_df))) == [
        (1, 2, first, 37, 39, False),
        (1, 4, second, 90, 92, False),
    ]


def test_long_conversations_expand_correctly_across_partitions(spark):
    lengths = (2, MAX_TURNS_WITHOUT_SHUFFLE, MAX_TURNS_WITHOUT_SHUFFLE + 1, 600)
    messages = [
        (("user", "assistant")[i % 2], generate_text(i, 2)) for i in range(max(lengths))
    ]
    rows = [(length, i, *messages[i]) for length in lengths for i in range(length)]
    rows += [(0, i, "user", "anyone?") for i in range(100)]
    rendered = [f"<turn>{role}\n{text}</turn>\n" for role, text in messages]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        examples_df = expand_prefix_targets(table(spark, rows, TURN_SCHEMA)).withColumn(
            "task", F.spark_partition_id()
        )
        actual = examples_df.collect()
    assert sorted(
        (row.conv_id, row.n_turns, row.text, row.is_whole) for row in actual
    ) == [
        (length, n, "".join(rendered[:n]), n == length)
        for length in lengths
        for n in range(2, length + 1, 2)
    ]
    assert len({row.task for row in actual if row.conv_id == 600}) > 1
    assert "ReusedExchange" in get_physical_plan(examples_df)


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn",
        ">",
        "\n",
        "<turn>",
        "</turn>\n",
        "$1",
        "%0A",
        "+ ",
        "é",
    ]
    cases = [
        tuple("".join(rng.choices(fragments, k=count)) for count in (3, 8, 8))
        for _ in range(300)
    ]
    rows = [(n, 0, role, text) for n, (role, text, _) in enumerate(cases)]
    rows += [(n, 1, "assistant", reply) for n, (_, _, reply) in enumerate(cases)]
    examples_df = expand_prefix_targets(table(spark, rows, TURN_SCHEMA)).orderBy(
        "conv_id"
    )
    parsed = values(examples_df.select(parse_turns(F.col("text")), trainable_text()))
    assert parsed == [
        ([(role, text), ("assistant", reply)], reply) for role, text, reply in cases
    ]


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        1: [
            (0, "user", None),
            (1, "assistant", None),
            (2, None, "who"),
            (None, "assistant", "last"),
        ],
        2: [
            (0, "assistant", "twice"),
            (0, "assistant", "twice"),
            (0, "user", "a"),
            (0, "user", "b"),
        ],
        3: [(5, "user", "never answered")],
        4: [(i, ("user", "assistant")[i % 2], generate_text(i, 3)) for i in range(151)],
        None: [(0, "user", ""), (1, "assistant", generate_text("long", 50_000))],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    digests = values(
        chat_example_digests(
            table(spark, rows, TURN_SCHEMA, "turns n_turns first")
        ).drop("formatted_chars")
    )
    expected = set()
    for conv_id, turns in conversations.items():
        target_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        expected.add(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(target_text),
                sha256_hex(target_text),
            )
        )
    assert set(digests) == expected
    assert (
        expand_prefix_targets(table(spark, rows, TURN_SCHEMA)).count() == 2 + 2 + 75 + 1
    )


def test_empty_input_returns_no_examples(spark):
    assert chat_example_digests(table(spark, [], TURN_SCHEMA)).collect() == []
