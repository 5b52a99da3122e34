"""Helpers for building structs and exploding them into rows, all compatible with Spark codegen."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.schemas import MEASURES


def build_struct(**fields: Any) -> Column:
    """Build a struct from named fields, treating non-Column values as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Emit one row per struct. Unlike ``unpivot``, this preserves the input partitioning."""
    return F.inline(F.array(*structs))


def explode_measures(**fields: Callable[[str], Any]) -> Column:
    """Emit one row per measure, with the measure name and each field computed from that name."""
    return explode_structs(
        build_struct(
            measure=measure,
            **{name: build_field(measure) for name, build_field in fields.items()}
        )
        for measure in MEASURES
    )


def as_double(name: str) -> Column:
    """Cast a column to double, the common type for measures in long format."""
    return F.col(name).cast("double")


def lookup_value(mapping: Mapping[Any, Any], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]


def quoted(name: str) -> str:
    """Backtick-quote a column name so it can contain dots, as data logger column names may."""
    return "`" + name.replace("`", "``") + "`"


def add_optimizer_barrier(df: DataFrame, untouched: Sequence[str] = ()) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate pushdown and column pruning.

    Pushing a filter below an expensive expression, such as a JSON parse, re-evaluates it for each
    reference, and pruning two consumers of a shuffle differently runs that shuffle twice.
    Pass partitioning columns in ``untouched`` so that Spark still recognises the partitioning.
    """
    packed = F.struct(*(quoted(name) for name in df.columns if name not in untouched))
    return df.select(*untouched, explode_structs([packed]))
