"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, its remaining documents are rejected too. Each host's
failure rate is first shrunk towards the mean across hosts using a fitted beta prior (empirical
Bayes), so that a small host is not rejected because of a few bad documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm.corpus import (
    document_id,
    bind_once,
    row_key,
    materialize,
    text_or_empty,
    exclude_documents,
    word_shingles,
)
from roomtide.operators.balanced import lookup_join, salt

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Captures the host of a URL without a leading "www."; a bare name is treated as the host.
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_MAX_HOST_LENGTH = 253


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. A value equal to its threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5
    # Lower and upper bounds on the prior's effective sample size, in documents.
    prior_weight: tuple[float, float] = (2.0, 1000.0)


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text metrics, ``base_failed``, ``kept`` and the host-level result for each row.

    ``host_col`` names a column of URLs or site names. A document is kept if it passes the rules
    and the smoothed ``host_failure_rate`` is within its threshold. If the host is null or empty,
    only the document rules apply. A null or empty text has no words and fails. Texts are never
    truncated, duplicate rows are all counted and returned, and ids may be null. Other columns are
    ignored, and empty input returns no rows.
    """
    fails_rules = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    hostname = F.substring(
        F.regexp_extract(F.lower(host_col), _HOST_PATTERN, 1), 1, _MAX_HOST_LENGTH
    )
    metrics = F.inline(F.array(compute_text_metrics(text_or_empty())))
    hostname = F.nullif(hostname, F.lit("")).alias("host")
    doc_metrics = docs.select(document_id(), row_key(), hostname, metrics)
    doc_metrics = materialize(doc_metrics.withColumn("base_failed", fails_rules))

    host_rates = materialize(
        estimate_host_failure_rates(doc_metrics, rules).select(
            "host", "host_failure_rate"
        )
    )
    host_failed = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    return lookup_join(
        doc_metrics, host_rates, ["host"], salt("row_key"), "left"
    ).select(
        *doc_metrics.drop("row_key", "host").columns,
        (~F.col("base_failed") & ~host_failed).alias("kept"),
        "host",
        "host_failure_rate",
        host_failed.alias("host_failed"),
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, host_col, rules).filter("not kept")
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text quality metrics, splitting words on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by trigrams that occur more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    return bind_once(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), build_metrics)


def estimate_host_failure_rates(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``n_docs``, ``n_failed`` and the posterior mean ``host_failure_rate`` per ``host``."""
    host_counts = materialize(
        doc_metrics.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed"))
    )
    prior_mean, prior_weight = _fit_beta_prior(host_counts, *rules.prior_weight)
    rate = (F.col("n_failed") + prior_mean * prior_weight) / (
        F.col("n_docs") + prior_weight
    )
    return host_counts.withColumn("host_failure_rate", rate)


def _fit_beta_prior(
    host_counts: DataFrame, min_weight: float, max_weight: float
) -> tuple[float, float]:
    """Fit the prior's mean and weight (alpha + beta) to host rates by the method of moments.

    Hosts are weighted equally regardless of size. Only variance in excess of sampling noise is
    attributed to real differences between hosts.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = host_counts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs")))
    mean, variance, sampling_noise = moments.first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_weight
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting the trigrams within each row makes duplicates adjacent and avoids a shuffle.
    """

    def find_duplicates(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram.words.isin(
                F.get(sorted_trigrams, index - 1).words,
                F.get(sorted_trigrams, index + 1).words,
            )

        return F.filter(sorted_trigrams, is_duplicate)

    trigrams = F.transform(
        word_shingles(words, 3),
        lambda shingle, index: F.struct(shingle.alias("words"), index.alias("at")),
    )
    duplicates = bind_once(F.sort_array(trigrams), find_duplicates)
    covered_positions = F.flatten(
        F.transform(duplicates, lambda trigram: F.sequence(trigram.at, trigram.at + 2))
    )
    return F.size(F.array_distinct(covered_positions))
