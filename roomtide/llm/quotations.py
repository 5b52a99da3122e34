"""Reconstruct conversations from quoted text in messages such as emails and forum posts.

A line's quote level is its number of leading ``>`` markers. The text at each level is split into
sentences, which are normalised and hashed so that trimmed and re-wrapped quotes still match. Each
quoted sentence is matched to the latest earlier message in the thread that contains it unquoted.
A message's parent is the message it quotes most at the outermost level that has a match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm.corpus import bind_once, materialize, text_or_empty
from roomtide.operators.balanced import (
    add_global_row_number,
    salt,
    spread_join,
    with_group_totals,
)
from roomtide.workspace import scratch_folder

TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"
TURNS_PER_PART = 256
# Match quotes in slices of this many consecutive messages to limit skew from frequent sentences.
SLICE_MESSAGES = 4096

_QUOTE_PREFIX_PATTERN = r"^(?:[ \t>]*>[ ]?)?"
_ATTRIBUTION_PATTERN = (
    r"(?iu)\b(?:wrote|writes|schrieb|a écrit|escribió)[^:]{0,80}:\s*$"
)
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n\s*\n"


def link_quotations(
    messages: DataFrame,
    thread: str = "conv_id",
    order: str = "turn",
    role: str = "role",
) -> DataFrame:
    """Link messages into conversations based on their quotes, and strip the quoted text.

    ``thread`` names the column that scopes quote matching, such as a mailing list or subject, and
    ``order`` names the column that gives the send order. The result contains ``thread``, ``sent``,
    ``role``, the unquoted ``text``, the parent message's ``parent_sent``, the reply ``depth``, a
    ``conversation`` id and a consecutive, zero-based ``position`` within the conversation.
    Positions are ordered by depth, then by ``order``, so replies follow their parents.

    A message with no matched quotes starts a new conversation. Null texts are treated as empty, and
    texts are never truncated. Null threads are grouped together, null order values sort first, and
    ties are broken by role and text. Duplicate rows count once. Other columns are ignored, and
    empty input returns no rows.
    """
    metadata_cols = [
        F.col(thread).alias("thread"),
        F.col(order).alias("sent"),
        F.col(role).alias("role"),
    ]
    parsed = messages.select(
        *metadata_cols, F.inline(F.array(_parse_message(text_or_empty())))
    ).distinct()
    with scratch_folder(messages.sparkSession) as folder:
        numbered = add_global_row_number(
            materialize(parsed, folder), parsed.columns, "message"
        )
        parents = materialize(_find_parents(numbered), folder)
        linked_messages = (
            numbered.drop("sentences")
            .join(parents.select("message", "parent_sent"), "message", "left")
            .join(_find_roots(parents, folder), "message", "left")
            .withColumn("conversation", F.coalesce("root", "message"))
            .fillna(0, "depth")
        )
        ranked = add_global_row_number(
            materialize(linked_messages, folder),
            ["conversation", "depth", "message"],
            "rank",
        )
    position = (F.col("rank") - F.col("first")).alias("position")
    return with_group_totals(
        ranked, "conversation", "message", first=F.min("rank")
    ).select(
        "thread",
        "sent",
        "role",
        "text",
        "parent_sent",
        "depth",
        "conversation",
        position,
    )


def format_conversations(
    linked_messages: DataFrame,
    template: str = TURN_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``link_quotations`` output as transcripts, one row per ``conversation`` and ``part``.

    Long conversations are split into parts to bound row size. Each row contains ``thread``,
    ``n_turns``, ordered ``sent`` and ``parent_sent`` arrays, and the ``transcript``. Each turn is
    rendered by filling ``template`` with its role (``unknown`` if null) and text.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    turn = F.format_string(template, role, "text").alias("turn")
    part = F.floor(F.col("position") / turns_per_part).alias("part")
    turns = F.sort_array(
        F.collect_list(F.struct("position", "sent", "parent_sent", turn))
    )
    return (
        linked_messages.groupBy("thread", "conversation", part)
        .agg(turns.alias("turns"))
        .select(
            "thread",
            "conversation",
            "part",
            F.size("turns").alias("n_turns"),
            "turns.sent",
            "turns.parent_sent",
            F.concat_ws("", "turns.turn").alias("transcript"),
        )
    )


def _parse_message(text: Column) -> Column:
    """Parse a message into a struct of unquoted ``text`` and ``sentences`` (level, hash, size)."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        body = F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")
        return F.struct(level.alias("level"), body.alias("body"))

    def build_message(lines: Column) -> Column:
        unquoted_text = F.concat_ws(
            "\n", F.filter(lines, lambda line: line.level == 0).body
        )
        levels = F.array_distinct(lines.level)
        sentences = F.transform(levels, lambda level: _hash_sentences(lines, level))
        return F.struct(
            F.btrim(unquoted_text, F.lit(" \t\r\n")).alias("text"),
            F.flatten(sentences).alias("sentences"),
        )

    return bind_once(
        bind_once(F.transform(F.split(text, r"\r?\n"), parse_line), _drop_attributions),
        build_message,
    )


def _drop_attributions(lines: Column) -> Column:
    """Drop lines like "Kim wrote:" that precede a deeper quote, allowing one blank line between."""

    def should_keep(line: Column, index: Column) -> Column:
        next_line = F.get(lines, index + 1)
        next_content = F.when(
            F.trim(next_line.body) == "", F.get(lines, index + 2)
        ).otherwise(next_line)
        return ~(
            (F.zeroifnull(next_content.level) > line.level)
            & line.body.rlike(_ATTRIBUTION_PATTERN)
        )

    return F.filter(lines, should_keep)


def _hash_sentences(lines: Column, level: Column) -> Column:
    # Blank out lines at other quote levels so that they end a sentence, like a paragraph break.
    bodies = F.transform(
        lines, lambda line: F.when(line.level == level, line.body).otherwise("")
    )
    sentences = F.split(F.lower(F.concat_ws("\n", bodies)), _SENTENCE_END_PATTERN)
    normalised = F.transform(
        sentences, lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", "")
    )
    return F.transform(
        F.array_distinct(F.array_remove(normalised, "")),
        lambda sentence: F.struct(
            level.alias("level"),
            F.xxhash64(sentence).alias("hash"),
            F.length(sentence).alias("size"),
        ),
    )


def _find_parents(messages: DataFrame) -> DataFrame:
    """Return ``parent`` and ``parent_sent`` for each ``message`` with a matched quote.

    This is an as-of join of quoted to unquoted sentences. Each quote looks for its source within
    its own slice, falling back to the latest source from earlier slices.
    """
    is_unquoted = F.col("level") == 0
    occurrences = messages.select(
        "thread", "sent", "message", F.inline("sentences")
    ).select(
        F.struct("thread", "hash").alias("sentence"),
        F.floor(F.col("message") / SLICE_MESSAGES).alias("slice"),
        F.when(is_unquoted, F.col("message")).alias("parent"),
        "message",
        "level",
        "size",
    )
    latest_source = F.max("parent")
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    carried_forward = (
        occurrences.groupBy("sentence", "slice")
        .agg(F.max("parent").alias("parent"))
        .withColumn(
            "parent",
            latest_source.over(preceding_rows.partitionBy("sentence").orderBy("slice")),
        )
        .filter(F.isnotnull("parent"))
    )
    # Carried-forward rows have a null message and sort first. A message's quotes sort before its
    # unquoted sentences, so it cannot match itself.
    slice_window = preceding_rows.partitionBy("sentence", "slice").orderBy(
        "message", F.desc("level")
    )
    parents = (
        occurrences.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("parent", latest_source.over(slice_window))
        .filter(~is_unquoted & F.isnotnull("parent"))
        .groupBy("message", "level", "parent")
        .agg(F.sum("size").alias("size"))
        .groupBy("message")
        .agg(F.max(F.struct(-F.col("level"), "size", "parent")).parent.alias("parent"))
    )
    parent_times = messages.select("message", "sent").toDF("parent", "parent_sent")
    return spread_join(parents, parent_times, ["parent"], salt("message"))


def _find_roots(parents: DataFrame, folder: str) -> DataFrame:
    """Find each reply's ``root`` and ``depth`` by pointer jumping.

    Each iteration doubles the distance covered along the parent chain. Replies that have reached
    their root are not updated in later iterations.
    """
    unresolved = parents.selectExpr("message", "parent AS root", "1L AS depth")
    resolved = unresolved.limit(0)
    while not unresolved.isEmpty():
        ancestors = resolved.union(unresolved).toDF("root", "next_root", "next_depth")
        joined = materialize(
            spread_join(unresolved, ancestors, ["root"], salt("message"), "left"),
            folder,
        )
        resolved = resolved.union(
            joined.filter(F.isnull("next_root")).select(*unresolved.columns)
        )
        unresolved = joined.filter(F.isnotnull("next_root")).selectExpr(
            "message", "next_root AS root", "depth + next_depth AS depth"
        )
    return resolved
