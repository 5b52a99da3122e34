"""Tests for quotation linking. All messages are synthetic."""

from pyspark.sql import functions as F

from roomtide.llm import quotations
from roomtide.llm.quotations import format_conversations, link_quotations
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text


def messages(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    return df.withColumns(
        dict.fromkeys(["thread", "message", "depth", "sentences"], F.lit("x"))
    )


def test_links_nested_trimmed_and_rewrapped_quotes_to_source_messages(spark):
    nested = "> Ann wrote:\n>> Is the room too warm?"
    rows = [
        (1, 0, "ann", "Is the room too warm? I measured it twice."),
        (
            1,
            1,
            "bo",
            "Ann wrote:\r\n\r\n> is the ROOM\r\n> too warm?\r\nOpen a window.",
        ),
        (1, 2, "ann", f"It is stuck.\nBo wrote:\n{nested}\n> Open a window."),
        (
            1,
            3,
            "cy",
            "> Is the room too warm?\nNo.\n > I measured it twice.\nWith what?",
        ),
        (1, 4, "di", "> A lost message.\n> > Open a window.\nAgreed."),
        (1, 5, "ed", "> Nobody said this.\nAs the poet wrote:\nNew topic."),
        (2, 9, "flo", "> Open a window.\nWrong thread."),
    ]
    linked = link_quotations(messages(spark, rows))
    assert_same_rows(
        linked.select("sent", "parent_sent", "depth", "position", "text"),
        [
            (0, None, 0, 0, "Is the room too warm? I measured it twice."),
            (1, 0, 1, 1, "Open a window."),
            (3, 0, 1, 2, "No.\nWith what?"),
            (2, 1, 2, 3, "It is stuck."),
            (4, 1, 2, 4, "Agreed."),
            (5, None, 0, 0, "As the poet wrote:\nNew topic."),
            (9, None, 0, 0, "Wrong thread."),
        ],
    )
    parts = format_conversations(linked, "%s: %s|", turns_per_part=3).filter("part = 1")
    expected = (1, 1, 2, [2, 4], [1, 1], "ann: It is stuck.|di: Agreed.|")
    assert_same_rows(parts.drop("conversation"), [expected])


def test_frequent_sentence_links_to_most_recent_source_message(spark, monkeypatch):
    monkeypatch.setattr(quotations, "SLICE_MESSAGES", 4)
    rows = [(1, turn, "user", "> Thanks.\nThanks.") for turn in range(20)]
    rows += [(1, turn, "user", "> Thanks.\nWelcome.") for turn in range(20, 40)]
    assert_same_rows(
        link_quotations(messages(spark, rows)).select(
            "sent", "parent_sent", "depth", "position"
        ),
        [
            (turn, min(turn - 1, 19) if turn else None, min(turn, 20), turn)
            for turn in range(40)
        ],
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = random_text(1, 30_000)
    rows = [
        (None, None, None, long_text),
        *[(None, 1, "b", f"{'>' * 3000} {long_text}\nShort.")] * 2,
        (None, 1, "c", "> Short.\nTied."),
        (7, 0, "a", None),
        (7, 1, "a", ""),
    ]
    transcripts = format_conversations(link_quotations(messages(spark, rows)), "%s:%s|")
    assert_same_rows(
        transcripts.select("thread", "transcript"),
        [(None, f"unknown:{long_text}|b:Short.|c:Tied.|"), (7, "a:|"), (7, "a:|")],
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(link_quotations(messages(spark, []))).count() == 0
