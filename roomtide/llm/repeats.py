"""Exact substring deduplication using suffix arrays.

1. Each task splits its texts into shards and finds repeats within each shard with a suffix array.
2. To avoid pairwise shard merges, each run of windows is keyed by a content-defined anchor. Only
   text *segments* whose anchor occurs more than once are compared across shards.
3. Identical segments are aggregated before the shuffle. The distinct segments of each anchor are
   sent to one task, where they are matched by binary search in a suffix array.
4. A skewed anchor with too many distinct segments, such as a line of boilerplate, is split by
   repeating these steps with a longer anchor, up to the full window width.

Hashes only determine which segments are compared; every reported repeat is verified byte for byte.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm.blocks import Batches, Columns, map_batches, iter_rows
from roomtide.llm.corpus import (
    content_digest,
    document_id,
    pack_with_row_key,
    bind_once,
    row_key,
    materialize,
    text_or_empty,
)
from roomtide.llm.suffix_array import Shard, find_true_runs
from roomtide.operators.balanced import salt, spread_join, with_group_totals
from roomtide.workspace import scratch_folder

MIN_LENGTH = 200
SHARD_BYTES = 1 << 16

_SPAN_SCHEMA = "row_key binary, start int, length int"
# Matches an incomplete UTF-8 sequence at either end of a text decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = (
    r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def find_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a window of ``min_length`` bytes that also
    occurs elsewhere, in the same text or another. All occurrences are removed, so no tie-breaking
    is needed. Spans are maximal, sorted, and use zero-based byte offsets with an exclusive ``end``.

    Null texts are treated as empty, and texts are never truncated. Every row counts as a document,
    so duplicate rows are repeats of each other; ids may be null or non-unique. Other columns are
    ignored, and empty input returns no rows. ``shard_bytes`` does not affect the result.
    """
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    data = F.col("row.text").cast("binary")
    return _with_spans(texts, min_length, shard_bytes).select(
        "row.doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        "spans",
        F.encode(
            F.array_join(_extract_retained_segments(data), ""), "ISO-8859-1"
        ).alias("kept"),
    )


def remove_repeated_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, preserving all columns.

    Partially removed characters are dropped entirely so that texts remain valid UTF-8. Documents
    with no text left are dropped; those that were already null or empty are returned unchanged.
    """
    valid_segments = F.transform(
        _extract_retained_segments(F.col("row.text").cast("binary")),
        lambda segment: F.regexp_replace(segment, _PARTIAL_UTF8_PATTERN, ""),
    )
    cleaned_text = F.encode(F.array_join(valid_segments, ""), "ISO-8859-1").cast(
        "string"
    )
    cleaned_rows = F.filter(
        F.array(F.col("row").withField("text", cleaned_text)), lambda r: r.text != ""
    )
    output_rows = F.when(F.size("spans") > 0, cleaned_rows).otherwise(F.array("row"))
    return _with_spans(docs, min_length, SHARD_BYTES).select(F.inline(output_rows))


def _with_spans(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return ``pack_with_row_key(docs)`` with each document's maximal repeated ``spans``."""
    if not 8 <= width <= shard_bytes <= 8 * SHARD_BYTES:
        raise ValueError(f"need 8 <= min_length <= shard_bytes <= {8 * SHARD_BYTES}")
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("data"))
    anchor_lengths = sorted({max(8, width // 3), max(8, width * 11 // 12), width})
    with scratch_folder(docs.sparkSession) as folder:
        spans = materialize(_repeats(texts, width, anchor_lengths, shard_bytes, folder))
    joined = pack_with_row_key(docs).join(spans, "row_key", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _repeats(
    texts: DataFrame,
    width: int,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
    folder: str,
) -> DataFrame:
    """Return the maximal ``spans`` covered by repeated windows for each ``row_key`` with any."""
    anchor_length, *remaining_lengths = anchor_lengths
    scan = partial(
        _scan_shards, width=width, anchor_length=anchor_length, shard_bytes=shard_bytes
    )
    scanned = materialize(
        map_batches(texts, scan, f"{_SPAN_SCHEMA}, anchor long"), folder
    )
    local_spans = scanned.filter(F.isnull("anchor")).drop("anchor")

    has_multiple_rows = F.col("n") > 1
    anchored_runs = scanned.filter(F.isnotnull("anchor"))
    candidate_runs = with_group_totals(
        anchored_runs, "anchor", "row_key", has_multiple_rows, n=F.count("*")
    )
    segment_data = F.substring("data", F.col("start") + 1, F.col("length")).alias(
        "data"
    )
    segments = texts.join(candidate_runs.drop("n").distinct(), "row_key")
    segments = materialize(
        segments.select("row_key", "start", "anchor", segment_data), folder
    )

    segment_key = content_digest(F.col("data")).alias("piece")
    segment_counts = segments.groupBy("anchor", "data").agg(
        F.count("*").alias("copies")
    )
    distinct_segments = materialize(segment_counts.select("*", segment_key), folder)
    duplicate_spans = distinct_segments.filter("copies > 1").select(
        "piece", F.lit(0), F.length("data")
    )
    candidates = with_group_totals(
        distinct_segments,
        "anchor",
        "piece",
        has_multiple_rows,
        n=F.count("*"),
        size=F.sum(F.length("data")),
    )
    is_skewed = (F.col("size") > shard_bytes) & F.lit(bool(remaining_lengths))
    candidates = materialize(
        candidates.select("anchor", "piece", "data", is_skewed.alias("crowded")), folder
    )

    partitioned = (
        candidates.filter("not crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    match_segments = partial(
        _match_anchor_segments, width=width, shard_bytes=shard_bytes
    )
    segment_spans = map_batches(
        partitioned.drop("crowded"), match_segments, _SPAN_SCHEMA
    ).union(duplicate_spans)
    skewed_segments = candidates.filter("crowded").select(
        F.col("piece").alias("row_key"), "data"
    )
    if not skewed_segments.isEmpty():
        recursive_spans = _repeats(
            skewed_segments, width, remaining_lengths, shard_bytes, folder
        )
        segment_spans = segment_spans.union(_explode_spans(recursive_spans, F.lit(0)))

    segment_offsets = segments.select(
        "row_key", F.col("start").alias("offset"), segment_key
    )
    merged_spans = _merge_overlapping_spans(segment_spans).withColumnRenamed(
        "row_key", "piece"
    )
    spans_with_offsets = spread_join(
        segment_offsets, merged_spans, ["piece"], salt("row_key")
    )
    return _merge_overlapping_spans(
        local_spans.union(_explode_spans(spans_with_offsets, F.col("offset")))
    )


def _scan_shards(
    batches: Batches, width: int, anchor_length: int, shard_bytes: int
) -> Iterator[Columns]:
    """Yield each shard's window runs with their anchors and its local repeats with null anchors."""
    # Split long texts into overlapping segments so that each window lies in exactly one.
    segments = (
        [(offset, key, data[offset : offset + shard_bytes + width - 1])]
        for key, data in iter_rows(batches)
        for offset in range(0, len(data) - width + 1, shard_bytes)
    )
    for groups in _pack_shards(segments, shard_bytes):
        offsets, keys, texts = zip(*(segment for (segment,) in groups))
        shard = Shard(texts, width)
        anchors, *anchored_runs = shard.anchors(anchor_length)
        run_starts, run_lengths = map(
            np.concatenate, zip(anchored_runs, find_true_runs(shard.repeated_windows()))
        )
        text_indices, starts, lengths = shard.spans(run_starts, run_lengths)
        null_anchors = pa.nulls(len(run_starts) - len(anchors), pa.int64())
        starts += np.array(offsets)[text_indices]
        anchors = pa.concat_arrays([pa.array(anchors), null_anchors])
        yield pa.array(keys).take(text_indices), starts, lengths, anchors


def _match_anchor_segments(
    batches: Batches, width: int, shard_bytes: int
) -> Iterator[Columns]:
    """Yield the spans of windows shared by distinct segments with the same anchor.

    The first segments of different anchors cannot match one another, so they need no suffix array.
    They are used to probe a suffix array built from all the remaining segments.
    """
    anchor_groups = (
        list(segments) for _, segments in groupby(iter_rows(batches), itemgetter(0))
    )
    for groups in _pack_shards(anchor_groups, shard_bytes):
        _, probe_keys, probe_texts = zip(*(segments[0] for segments in groups))
        _, build_keys, build_texts = zip(
            *(segment for segments in groups for segment in segments[1:])
        )
        probe_shard = Shard(probe_texts, width)
        build_shard = Shard(build_texts, width)
        build_mask = build_shard.repeated_windows()
        probe_mask = np.zeros(probe_shard.size, bool)
        build_positions, probe_positions = build_shard.shared_windows(probe_shard)
        build_mask[build_positions] = probe_mask[probe_positions] = True
        for shard, keys, mask in (
            (build_shard, build_keys, build_mask),
            (probe_shard, probe_keys, probe_mask),
        ):
            text_indices, starts, lengths = shard.spans(*find_true_runs(mask))
            yield pa.array(keys).take(text_indices), starts, lengths


def _pack_shards(
    groups: Iterable[list[tuple]], shard_bytes: int
) -> Iterator[list[list[tuple]]]:
    """Pack groups of rows into shards without splitting them. A row's last field is its bytes."""
    buffer, size = [], 0
    for group in groups:
        buffer.append(group)
        size += sum(len(row[-1]) for row in group)
        if size >= shard_bytes:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("row_key").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("after_gap", F.col("start") > max_previous_end)
        .withColumn("span", F.count_if("after_gap").over(span_window))
        .groupBy("row_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _explode_spans(rows: DataFrame, offset: Column) -> DataFrame:
    """Explode ``spans`` into one row per span, shifted by ``offset``."""
    spans = rows.select("row_key", offset.alias("offset"), F.inline("spans"))
    return spans.selectExpr(
        "row_key", "offset + start AS start", "end - start AS length"
    )


def _extract_retained_segments(data: Column) -> Column:
    """Return the segments outside ``spans`` as Latin-1 strings (one character per byte)."""

    def extract_segments(content: Column) -> Column:
        starts = F.array_prepend(F.col("spans.end"), 0)
        ends = F.array_append(F.col("spans.start"), F.length(content))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.decode(
                F.substring(content, start + 1, end - start), "ISO-8859-1"
            ),
        )

    return bind_once(data, extract_segments)
