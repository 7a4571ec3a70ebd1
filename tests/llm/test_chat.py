"""Test snapshot deduplication and conversation formatting. All turns are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shredline.llm.chat import ChatTemplate, format_conversations
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import table
from tests.plans import plan_of

pytestmark = pytest.mark.usefixtures("interpreted")

MINIMAL_TEMPLATE = ChatTemplate("<", ">", ";")


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def test_drops_duplicate_and_prefix_conversations(spark, any_group_size):
    rng = random.Random(3)
    messages = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = {
        conv_id: tuple(rng.choices(messages, k=rng.randint(1, 5)))
        for conv_id in range(150)
    }
    rows = [
        (conv_id, conv_id + 3 * index, *turn)
        for conv_id in chats
        for index, turn in enumerate(chats[conv_id])
    ]
    copy_counts = Counter(chats.values())
    min_id_by_chat = {chat: conv_id for conv_id, chat in reversed(chats.items())}
    prefixes = {chat[:length] for chat in copy_counts for length in range(len(chat))}
    expected = [
        (
            min_id_by_chat[chat],
            len(chat),
            "".join(f"<{role}>{text};" for role, text in chat),
            copy_counts[chat],
        )
        for chat in copy_counts.keys() - prefixes
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows))), MINIMAL_TEMPLATE
    )
    assert_rows(formatted_df.select("conv_id", "n_turns", "text", "n_copies"), expected)


def test_trained_spans_cover_assistant_text_and_end_marker(spark):
    rows = [
        (1, 0, "system", "Be 😀."),
        (1, 1, "assistant", "Héllo"),
        (1, 2, "user", "?"),
        (1, 3, "assistant", ""),
    ]
    [(text, spans)] = collect_rows(
        format_conversations(make_turns_df(spark, rows)).select("text", "trained_spans")
    )
    assert text.startswith(
        "<|im_start|>system\nBe 😀.<|im_end|>\n<|im_start|>assistant\nHéllo<|im_end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "Héllo<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_handles_nulls_tied_turns_and_duplicate_rows(spark):
    long_text = "z" * 1_000_000
    rows = [
        (1, None, "user", long_text),
        (1, 0, None, None),
        (1, 0, None, ""),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, [*rows, *rows, (None, 0, "user", "lost")]),
        MINIMAL_TEMPLATE,
    )
    assert_rows(
        formatted_df.select("conv_id", "text"),
        [(1, f"<unknown>;<user>a;<user>b;<user>{long_text};")],
    )


def test_long_conversation_is_split_across_rows(spark, tiny_group_limits):
    rows = [
        (conv_id, turn, "u", str(turn))
        for conv_id, length in [(1, 4), (2, 5)]
        for turn in range(length)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rows), MINIMAL_TEMPLATE, turns_per_row=2
    ).select("conv_id", "part", "text")
    assert_rows(
        formatted_df, [(2, 0, "<u>0;<u>1;"), (2, 1, "<u>2;<u>3;"), (2, 2, "<u>4;")]
    )


def test_deduplicates_snapshots_across_short_and_long_conversations(spark):
    chats = {1: "a", 2: "abc", 3: "xy", 4: "xy", 5: "z"}
    rows = [
        (conv_id, turn, "u", text)
        for conv_id, texts in chats.items()
        for turn, text in enumerate(texts)
    ]
    duplicate_rows = [row for row in rows if row[0] == 3]
    formatted_df = format_conversations(
        make_turns_df(spark, rows + duplicate_rows), MINIMAL_TEMPLATE, turns_per_row=2
    )
    expected = [
        (2, 0, "<u>a;<u>b;", 1),
        (2, 1, "<u>c;", 1),
        (3, 0, "<u>x;<u>y;", 2),
        (5, 0, "<u>z;", 1),
    ]
    assert_rows(formatted_df.select("conv_id", "part", "text", "n_copies"), expected)


def test_texts_are_read_and_shuffled_once(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    formatted_df = format_conversations(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    assert formatted_df.collect()
    final_plan = plan_of(formatted_df).split("== Initial Plan ==")[0]
    shuffles = Counter(re.findall(r"- Exchange hashpartitioning\((\w+)", final_plan))
    # Turns and retained ids are shuffled by conv_id; full conversations and prefixes are shuffled by hash.
    assert final_plan.count("FileScan") == 1 and shuffles == {
        "conv_id": 2,
        "high": 2,
    }, final_plan


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_turns_df(spark, [])).isEmpty()
