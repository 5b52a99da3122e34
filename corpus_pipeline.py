"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes a session, the output of the previous stage, and the data directory. All stages
except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.corpus import materialize
from roomtide.llm.decontamination import drop_contaminated
from roomtide.llm.encoding import encode_texts
from roomtide.llm.near_duplicates import drop_near_duplicates
from roomtide.llm.plans import VOCABULARY
from roomtide.llm.quality import drop_low_quality
from roomtide.llm.repeats import remove_repeated_spans
from roomtide.llm.vocabulary import resolve_tokenizer_path
from roomtide.sources.dataset import read_table


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all those from low-quality sources.

    Duplicate rows get the same result. A document without a source is evaluated individually.
    """
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one copy of each duplicate row.

    Null and blank texts are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages of 200 bytes or more and recompute ``n_chars``.

    Documents whose text is removed entirely are dropped. Null and empty texts pass through.
    """
    return remove_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows containing at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``ids``. Null or empty texts yield no tokens."""
    return encode_texts(docs, resolve_tokenizer_path(VOCABULARY))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
