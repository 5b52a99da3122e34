"""Running numpy code in tasks on blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.shipping import ship_library

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]

# What a row weighs besides its text, so that a block of empty texts is bounded as well.
_ROW_OVERHEAD_BYTES = 256


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Run ``work`` on each partition; it yields columns in the order of ``schema``."""
    ship_library(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def typed(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            arrays = [
                pa.array(values, field.type) for values, field in zip(columns, fields)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return rows.mapInArrow(typed, schema)


def iter_text_blocks(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Slices in which the column ``text`` has at most ``size`` bytes beyond its first row."""
    for batch in batches:
        weights = pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        block_of_row = np.cumsum(weights, dtype=np.int64) // size
        _, firsts, counts = np.unique(
            block_of_row, return_index=True, return_counts=True
        )
        for first, count in zip(firsts, counts):
            yield batch.slice(first, count)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """The rows as tuples of Python values."""
    for batch in batches:
        for first in range(0, batch.num_rows, 512):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(first, 512).columns)
            )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each item starts when items of these lengths lie end to end, and where all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values in place, by the finalizer of the SplitMix64 generator."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values
