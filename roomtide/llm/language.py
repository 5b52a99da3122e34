"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases that occur in a language's labelled sample. With c phrases
in n bytes and a sample of m bytes, c log(m) / n estimates the cross entropy. The language with the
lowest estimate is predicted.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.shapes import lookup_value
from roomtide.llm.blocks import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    iter_text_blocks,
)
from roomtide.llm.corpus import document_id, materialize, text_or_empty
from roomtide.llm.suffix_automaton import PADDING, SuffixAutomaton
from roomtide.workspace import scratch_folder

UNDETERMINED = "und"
SAMPLE_ROWS = 256
MAX_LANGUAGES = 256

_PASSAGE_CHARS = 160
_LANE_BYTES = 512
_BLOCK_BYTES = 1 << 23


def train_language_models(
    labelled: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> dict[str, SuffixAutomaton]:
    """Build a suffix automaton for each value of ``lang``, ordered by language name.

    Each language is trained on at most ``sample_rows`` distinct passages, each from a different
    row. Rows and start positions are chosen by hashing the text, so sampling is deterministic and
    duplicates count once. Rows with a null language or no letters are skipped.
    """
    n_positions = F.greatest(F.length("text") - _PASSAGE_CHARS + 1, F.lit(1))
    # Start the passage at the first letter at or after this position, wrapping around if needed.
    start = (F.pmod(F.xxhash64("text"), n_positions) + 1).cast("int")
    rotated = F.concat(F.substr("text", start), F.lit(" "), "text")
    passage = F.regexp_extract(rotated, rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARS - 1}}}", 0)
    passages = labelled.filter(F.isnotnull("lang") & _has_letter()).select(
        F.col("lang").cast("string"), _normalize_text(passage).alias("passage")
    )
    with scratch_folder(labelled.sparkSession) as folder:
        sampled = sample_passages(materialize(passages.distinct(), folder), sample_rows)
        sample_text = F.concat_ws(" ", F.sort_array(F.collect_list("passage")))
        samples = sampled.groupBy("lang").agg(sample_text).collect()
    return {lang: SuffixAutomaton(sample.encode()) for lang, sample in sorted(samples)}


def sample_passages(passages: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest ``passage`` hashes for each ``lang``.

    Input rows must be distinct. A histogram of hash bit lengths is used to prefilter them, so the
    task that ranks a language receives only about twice ``max_rows`` rows, regardless of skew.
    """
    passage_hash = F.xxhash64("passage")
    # Flipping the sign bit preserves the sort order when the hashes are read as unsigned.
    bit_length = F.length(F.bin(passage_hash.bitwiseXOR(-(2**63))))
    n_shorter = F.sum("count").over(Window.partitionBy("lang").orderBy("bits")) - F.col(
        "count"
    )
    max_bit_lengths = (
        passages.groupBy("lang", bit_length.alias("bits"))
        .count()
        .withColumn("shorter", n_shorter)
        .filter(F.col("shorter") < max_rows)
        .groupBy("lang")
        .agg(F.max("bits"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(max_bit_lengths) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not max_bit_lengths:
        return passages.limit(0)
    rank_window = Window.partitionBy("lang").orderBy(passage_hash, "passage")
    return (
        passages.filter(
            bit_length <= lookup_value(dict(max_bit_lengths), F.col("lang"))
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_rows)
        .drop("place")
    )


def identify_languages(
    docs: DataFrame, languages: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Predict the language of each row from its text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` and the predicted language's ``bits_per_byte``.
    The score, from 0 to 1, is the relative reduction in code length over the second-best language,
    or 1 if there is only one language. Ties resolve to the first language and score 0.

    Texts that are null or have no letters are labelled ``und`` with score 0, as are all texts if
    ``languages`` is empty. Texts are never truncated. Duplicate rows are preserved, and ids may be
    null. Other columns are ignored, and empty input returns no rows.
    """
    text = (
        F.when(_has_letter(), _normalize_text(text_or_empty()))
        .otherwise("")
        .cast("binary")
    )
    # The broadcast is bounded: at most MAX_LANGUAGES automata of capped samples, about 1 MB each.
    classify = partial(
        _classify_partition,
        model=docs.sparkSession.sparkContext.broadcast(dict(languages)),
    )
    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return map_batches(docs.select(document_id(), text.alias("text")), classify, schema)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalize_text(text: Column) -> Column:
    """Normalize to single-spaced lowercase words; digits and markup carry no language signal."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    return F.regexp_replace(padded, r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]", " ")


def _classify_partition(batches: Batches, model: Broadcast) -> Iterator[Columns]:
    labels = np.array([*model.value, UNDETERMINED], object)
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        texts = block["text"].to_pylist()
        sizes = np.array([len(text) for text in texts])
        # Split texts into fixed-width lanes for vectorized parsing. Each lane boundary splits one
        # phrase, which affects all languages equally.
        n_lanes = np.maximum(-(-sizes // _LANE_BYTES), 1)
        padded = (
            text.ljust(n * _LANE_BYTES, bytes([PADDING]))
            for text, n in zip(texts, n_lanes)
        )
        lanes = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        )

        code_lengths = np.full((len(labels) + 1, len(texts)), np.inf)
        for lang_index, automaton in enumerate(model.value.values()):
            n_phrases = np.add.reduceat(
                automaton.count_phrases(lanes), lengths_to_offsets(n_lanes)[:-1]
            )
            code_lengths[lang_index] = n_phrases * math.log2(automaton.size + 256)
        has_prediction = (sizes > 0) & bool(model.value)
        best, second_best = np.where(
            has_prediction, np.sort(code_lengths, axis=0)[:2], 1.0
        )
        predictions = labels[np.where(has_prediction, code_lengths.argmin(axis=0), -1)]
        entropy = np.ma.array(best / np.maximum(sizes, 1), mask=~has_prediction)
        yield block["doc_id"], predictions, 1 - best / second_best, entropy
