"""Test linking replies to the messages they quote. All messages are synthetic."""

import random
import textwrap

from pyspark.sql.functions import lit

from reelwright.llm.quotations import format_chats, link_quotations
from tests.llm.corpus import generate_text
from tests.support import assert_rows, make_df, measured

TURN_COLUMNS = ("conversation_id", "turn", "message_id", "parent_id", "depth", "text")


def make_messages_df(spark, rows):
    return make_df(
        spark, rows, "message_id long, sent_at long, role string, text string"
    ).repartition(3)


def test_links_thread_with_nested_trimmed_and_rewrapped_quotes(spark):
    question = "Which lens suits night scenes?\nMine is too slow for them."
    rows = [
        (30, 1, "user", question),
        (
            20,
            2,
            "assistant",
            "On Monday, Kim wrote:\n> WHICH lens suits\r\n> night scenes?\n\nTry a fast prime lens.",
        ),
        (
            10,
            4,
            "user",
            "Thanks a lot!\n\nSam wrote:\n\n> Kim wrote:\n> > Which lens suits night scenes?\n> Try a fast prime lens.",
        ),
        (40, 3, None, "First this.\n>Mine is too slow for them.\nI wrote:\nthen that."),
        (
            50,
            5,
            "user",
            ">> Try a fast prime lens.\n> A reply that the archive lacks.\nAgreed.",
        ),
        (60, 6, "user", "> Nobody here said this sentence.\nIs 3 > 2?"),
    ]
    turns_df = link_quotations(make_messages_df(spark, rows))
    assert_rows(
        turns_df.select(*TURN_COLUMNS),
        [
            (30, 0, 30, None, 0, question),
            (30, 1, 20, 30, 1, "Try a fast prime lens."),
            (30, 2, 40, 30, 1, "First this.\n\nI wrote:\nthen that."),
            (30, 3, 10, 20, 2, "Thanks a lot!"),
            (30, 4, 50, 20, 2, "Agreed."),
            (60, 0, 60, None, 0, "Is 3 > 2?"),
        ],
    )
    assert_rows(
        format_chats(
            turns_df.filter("conversation_id = 30"), template="%s: %.5s|", max_turns=3
        ),
        [
            (
                30,
                0,
                [30, 20, 40],
                [None, 30, 30],
                "user: Which|assistant: Try a|user: First|",
            ),
            (30, 1, [10, 50], [20, 20], "user: Thank|user: Agree|"),
        ],
    )


def test_reconstructs_random_reply_trees_despite_boilerplate(spark, any_scale):
    rng = random.Random(15)
    ids = rng.sample(range(10_000), 120)
    messages = []
    expected = []
    for i, message_id in enumerate(ids):
        parent_idx = (
            i - 1
            if 0 < i < 20
            else rng.randrange(i) if i and rng.random() < 0.8 else None
        )
        body = f"{generate_text(rng, 8)}. Sent from my portable typewriter, so please excuse my brevity and my typing errors."
        quote = (
            "" if parent_idx is None else textwrap.indent(messages[parent_idx][3], "> ")
        )
        messages.append(
            (message_id, i, "user", "\n".join(rng.sample([quote, body], 2)))
        )
        root_id = message_id if parent_idx is None else expected[parent_idx][0]
        turn = sum(row[0] == root_id for row in expected)
        parent_and_depth = (
            (None, 0)
            if parent_idx is None
            else (ids[parent_idx], expected[parent_idx][4] + 1)
        )
        expected.append((root_id, turn, message_id, *parent_and_depth, body))
    assert_rows(
        link_quotations(make_messages_df(spark, messages)).select(*TURN_COLUMNS),
        expected,
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        *[(1, 5, "user", "> pong\nping")] * 2,
        (2, 5, "user", "> ping\npong"),
        (None, None, None, "> pong"),
        (3, 1, "user", None),
        (3, 2, "user", "> itself\nitself"),
    ]
    conflicting_df = make_messages_df(spark, rows).withColumns(
        dict.fromkeys(["number", "turn", "level", "thread"], lit("x"))
    )
    assert_rows(
        link_quotations(conflicting_df).select(*TURN_COLUMNS),
        [
            (1, 0, 1, None, 0, "ping"),
            (1, 1, 2, 1, 1, "pong"),
            (1, 2, None, 2, 2, ""),
            (3, 0, 3, None, 0, ""),
            (3, 0, 3, None, 0, "itself"),
        ],
    )


def test_links_quote_of_last_sentence_in_long_message(spark):
    long_text = "\n".join(f"This is sentence number {i}." for i in range(30_000))
    rows = [
        (1, 1, "user", long_text),
        (2, 2, "user", ">" * 50_000 + " This is sentence number 29999.\nIndeed."),
    ]
    turns_df = link_quotations(make_messages_df(spark, rows))
    assert_rows(
        turns_df.select(*TURN_COLUMNS),
        [(1, 0, 1, None, 0, long_text), (1, 1, 2, 1, 1, "Indeed.")],
    )


def test_quoted_text_is_neither_stored_nor_shuffled(spark):
    rng = random.Random(16)
    rows = [
        (i, i, "user", f"> {rng.randbytes(50_000).hex()}\nNoted.") for i in range(20)
    ]
    messages_df = make_df(
        spark, rows, "message_id long, sent_at long, role string, text string"
    )
    with measured(spark) as metrics:
        assert_rows(link_quotations(messages_df).select("text"), [("Noted.",)] * 20)
    assert metrics["shuffleWriteBytes"] + metrics["outputBytes"] < 100_000


def test_deep_reply_chain_does_not_amplify_writes_of_other_messages(spark):
    chain_rows = [(i, i, "user", f"> Link {i - 1}\nLink {i}") for i in range(33)]
    standalone_rows = [(i, i, "user", None) for i in range(100, 5100)]
    with measured(spark) as metrics:
        turns_df = link_quotations(
            make_messages_df(spark, chain_rows + standalone_rows)
        )
    assert_rows(
        turns_df.filter("depth > 0").select(*TURN_COLUMNS[:-1]),
        [(0, i, i, i - 1, i) for i in range(1, 33)],
    )
    assert metrics["outputRecords"] < 5 * turns_df.count()


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_quotations(make_messages_df(spark, []))).collect() == []
