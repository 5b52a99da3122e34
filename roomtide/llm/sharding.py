"""Split a corpus into size-balanced shards using histogram sort (Kale and Krishnan, 1993).

Documents are ordered by a key whose high bits hash the text and whose low bits hash the id, which
randomizes their order while keeping duplicate texts adjacent. Each pass over a narrow table counts
the exact bytes per key range and refines the bins where a shard boundary is still out of
tolerance. The full documents are then shuffled only once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.shapes import quoted
from roomtide.llm.corpus import materialize, text_or_empty
from roomtide.workspace import scratch_folder

_TEXT_BITS, _ID_BITS, _PROBE_BITS = 40, 16, 8
_SHIFTS = range(_TEXT_BITS + _ID_BITS - _PROBE_BITS, -1, -_PROBE_BITS)
_SMALL_BIN_ROWS = 100
_TASK_BYTES = 1 << 28
_ADDED_COLUMNS = ("size", "shard", "slot")


class _HistogramBin(NamedTuple):
    """Statistics for the key range between two adjacent probes."""

    first_key: int
    shift: int
    rows: int
    size: int
    lowest: int
    highest: int


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001, heavy_share: float = 0.25
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (consecutive from 0 within the shard).

    The size is the text's UTF-8 length plus one, so null and empty texts have size one. Each
    boundary is within ``tolerance`` times the shard size of its ideal position, or else at the
    nearer end of the document or duplicate group spanning that position, however large. A
    duplicate group is split only if it exceeds ``heavy_share`` of a shard or is too large for one
    task.

    The result is independent of input order. Duplicate rows get adjacent slots in arbitrary order,
    and ids may be null. Other columns pass through unless they share a name with one of the three
    added columns. Empty input returns no rows, and very small input leaves some shards empty.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    text_bits = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - _TEXT_BITS)
    key = F.shiftleft(text_bits, _ID_BITS) + F.pmod(F.xxhash64("doc_id"), 1 << _ID_BITS)
    size = F.octet_length(text_or_empty()).cast("long") + 1
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in _ADDED_COLUMNS
    ]
    # Positional aliases avoid name collisions while still allowing column pruning.
    aliases = [f"_{index}" for index in range(len(passthrough_cols))]
    keyed = docs.select(key, size, "doc_id", *map(quoted, passthrough_cols))
    keyed = keyed.toDF("key", "size", "id", *aliases)
    with scratch_folder(spark) as folder:
        keys = materialize(keyed.select("key", "size"), folder)
        bins, refined = _build_histogram(keys, n_shards, tolerance, heavy_share)

    # There are at most 256 bins per pass, shard and task, so the lookup table is always small.
    lookup_json = F.lit(json.dumps(list(_assign_bins_to_shards(bins, n_shards))))
    lookup = F.inline(
        F.from_json(
            lookup_json, "array<struct<cell: long, shard: int, first_slot: long>>"
        )
    )
    assigned = keyed.withColumn("cell", _get_bin_start(refined)).join(
        F.broadcast(spark.range(1).select(lookup)), "cell"
    )
    bin_window = Window.partitionBy("cell").orderBy("key", "id")
    slot = F.col("first_slot") + F.row_number().over(bin_window) - 1
    return assigned.select(*aliases, "size", "shard", slot).toDF(
        *passthrough_cols, *_ADDED_COLUMNS
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.001
) -> None:
    """Write the output of ``assign_shards`` to a new Parquet dataset partitioned by shard."""
    assigned = assign_shards(docs, n_shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    assigned.write.partitionBy("shard").parquet(path)


def _build_histogram(
    keys: DataFrame, n_shards: int, tolerance: float, heavy_share: float
) -> tuple[list[_HistogramBin], dict[int, list[int]]]:
    """Return the final bins in key order and the key prefixes refined at each shift."""
    n_tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bins: list[_HistogramBin] = []
    refined: dict[int, list[int]] = {}
    pending_keys = keys
    for shift in _SHIFTS:
        bin_stats = pending_keys.groupBy(_floor_key(shift)).agg(
            F.lit(shift), F.count("*"), F.sum("size"), F.min("key"), F.max("key")
        )
        bins = sorted([*bins, *(_HistogramBin(*row) for row in bin_stats.collect())])
        to_refine = set(
            _find_bins_to_refine(bins, n_shards, n_tasks, tolerance, heavy_share)
        )
        refined[shift] = sorted(bin_.first_key >> shift for bin_ in to_refine)
        if not to_refine:
            break
        bins = [bin_ for bin_ in bins if bin_ not in to_refine]
        pending_keys = keys.filter(F.shiftright("key", shift).isin(refined[shift]))
    return bins, refined


def _find_bins_to_refine(
    bins: list[_HistogramBin],
    n_shards: int,
    n_tasks: int,
    tolerance: float,
    heavy_share: float,
) -> Iterator[_HistogramBin]:
    """Yield splittable bins that span a shard boundary or have too many rows for one task."""
    shard_size = sum(bin_.size for bin_ in bins) / n_shards
    max_group_size = min(heavy_share * shard_size, _TASK_BYTES)
    max_rows = max(_SMALL_BIN_ROWS, sum(bin_.rows for bin_ in bins) / n_tasks)
    for bin_, byte_offset in zip(
        bins, accumulate((bin_.size for bin_ in bins), initial=0)
    ):
        is_single_group = (
            bin_.shift >= _ID_BITS
            and bin_.lowest >> _ID_BITS == bin_.highest >> _ID_BITS
        )
        if bin_.lowest == bin_.highest or (
            is_single_group and bin_.size <= max_group_size
        ):
            continue
        start = byte_offset / shard_size
        end = (byte_offset + bin_.size) / shard_size
        if int(start + tolerance) + 1 < end - tolerance or bin_.rows > max_rows:
            yield bin_


def _assign_bins_to_shards(
    bins: list[_HistogramBin], n_shards: int
) -> Iterator[dict[str, int]]:
    """Assign each bin to the shard containing its middle byte, starting at the next free slot."""
    total_size = sum(bin_.size for bin_ in bins)
    byte_offset = 0
    next_slot = [0] * n_shards
    for bin_ in bins:
        shard = (2 * byte_offset + bin_.size) * n_shards // (2 * total_size)
        yield {"cell": bin_.first_key, "shard": shard, "first_slot": next_slot[shard]}
        byte_offset += bin_.size
        next_slot[shard] += bin_.rows


def _floor_key(shift: int) -> Column:
    return F.shiftleft(F.shiftright("key", shift), shift)


def _get_bin_start(refined: dict[int, list[int]]) -> Column:
    """Return the first key of a row's bin, taken from the first pass that did not refine it."""
    return F.coalesce(
        *(
            F.when(~F.shiftright("key", shift).isin(prefixes), _floor_key(shift))
            for shift, prefixes in refined.items()
        )
    )
