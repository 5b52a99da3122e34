"""Plans that run the corpus operators on a directory's ``documents`` and ``benchmark`` tables."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.corpus import text_or_empty
from roomtide.llm.decontamination import find_contamination
from roomtide.llm.encoding import decode_ids, encode_texts
from roomtide.llm.language import identify_languages, train_language_models
from roomtide.llm.licences import scan_licences
from roomtide.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from roomtide.llm.quality import evaluate_quality
from roomtide.llm.repeats import find_repeated_spans
from roomtide.llm.sharding import assign_shards
from roomtide.llm.token_counts import count_tokens
from roomtide.llm.vocabulary import resolve_tokenizer_path
from roomtide.sources.dataset import read_table

VOCABULARY = "word_bpe_49k.json"
SHARDS = 16


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated span statistics and a digest of its retained bytes."""
    return find_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it and its source pass the quality rules."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("row_key")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 2,048-token context window."""
    return count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(VOCABULARY)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contaminated documents and the benchmark items they contain."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).drop(
        "row_key"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to byte-balanced shards, with a text checksum for auditing.

    Byte-balanced shards are recomputed when the shard count grows, so ``grown_shard`` is null.
    """
    docs = _read_documents(spark, data_dir)
    docs_with_checksums = docs.select(
        "doc_id", "text", F.crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(docs_with_checksums, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(VOCABULARY)
    return decode_ids(
        encode_texts(_read_documents(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component using four-word shingles."""
    similarity = SimilarityConfig(shingle_words=4, percent=80)
    return find_near_duplicates(_read_documents(spark, data_dir), similarity).drop(
        "row_key"
    )


def get_reference_sql(plan_name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a plan, or ``None`` if it has no SQL equivalent."""
    sql_file = files(__package__).joinpath("sql", f"{plan_name}.sql")
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
