"""Shared helpers for corpus operators: row keys, text expressions and intermediate tables."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.workspace import create_work_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_id() -> Column:
    """Return ``doc_id`` cast to long, the type used in all outputs."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def content_digest(content: Column) -> Column:
    """Hash text or binary content to 16 bytes, making collisions negligible at corpus scale."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key() -> Column:
    """Hash ID and text into a row key that needs no shuffle and tolerates null or duplicate IDs."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return content_digest(F.concat(doc_id, F.lit(":"), text_or_empty())).alias(
        "row_key"
    )


def pack_with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``row_key``, preserving all columns."""
    return (
        pack_with_row_key(docs)
        .join(rejected.select("row_key"), "row_key", "left_anti")
        .select("row.*")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def word_shingles(words: Column, width: int) -> Column:
    """Return space-joined n-grams of ``width`` words in order; empty if there are too few words."""

    def build_shingles(tokens: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the whole array for each element.
        def build_shingle(first_word: Column, index: Column) -> Column:
            return F.concat_ws(
                " ", first_word, *(F.get(tokens, index + n) for n in range(1, width))
            )

        return F.transform(
            F.slice(tokens, 1, F.greatest(F.size(tokens) - width + 1, F.lit(0))),
            build_shingle,
        )

    return bind_once(words, build_shingles)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately. A
    multi-step job then only needs enough shuffle disk space for its largest step.
    """
    spark = df.sparkSession
    path = f"{folder or create_work_folder(spark, 'corpus')}/{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
