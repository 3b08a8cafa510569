"""Test chat snapshot deduplication against an all-pairs comparison. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import in_order
from tillcast.llm.chat import ChatTemplate, format_chats
from tillcast.sources.literals import create_local_df

SIMPLE_TEMPLATE = ChatTemplate("<", ">", ";")


def create_chat_log(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["entry", "position", "part", "n_copies"], F.lit("clash"))
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_drops_duplicate_and_prefix_conversations(spark):
    rng = random.Random(5)
    turns = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = {
        conv_id: rng.choices(turns, k=rng.randint(1, 4)) for conv_id in range(80)
    } | {80: turns * 40}
    rows = [
        (conv_id, 10 * i + conv_id, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    expected = [
        (
            conv_id,
            list(chats.values()).count(chat),
            "".join(f"<{role}>{text};" for role, text in chat),
        )
        for conv_id, chat in chats.items()
        if not any(
            other[: len(chat)] == chat
            and (len(other) > len(chat) or other_id < conv_id)
            for other_id, other in chats.items()
        )
    ]
    assert 10 < len(expected) < 60
    formatted_df = format_chats(
        create_chat_log(spark, rng.sample(rows, len(rows))), SIMPLE_TEMPLATE
    )
    assert in_order(
        formatted_df.select("conv_id", "n_copies", "text").collect()
    ) == in_order(expected)


def test_formats_edge_case_rows_and_splits_long_chats(spark):
    rows = [
        (1, 0, "assistant", "é😀"),
        (1, 0, "user", "tie"),
        (1, 0, "user", "tie"),
        (1, None, "assistant", "last"),
        (1, 7, None, None),
        (None, 0, "user", "no id"),
        (2, 0, "user", "x" * 200_000),
        (3, 0, "user", "x" * 199_999),
    ]
    formatted_rows = format_chats(
        create_chat_log(spark, rows), SIMPLE_TEMPLATE, turns_per_part=3
    ).collect()
    actual = [
        (*row[:5], [row.text[start:end] for start, end in row.trained_spans])
        for row in formatted_rows
    ]
    assert in_order(actual) == [
        (1, 1, 0, 3, "<user>tie;<assistant>é😀;<unknown>;", ["é😀;"]),
        (1, 1, 1, 1, "<assistant>last;", ["last;"]),
        (2, 1, 0, 1, f"<user>{'x' * 200_000};", []),
        (3, 1, 0, 1, f"<user>{'x' * 199_999};", []),
        (None, 1, 0, 1, "<user>no id;", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_chat_log(spark, [])).collect() == []
