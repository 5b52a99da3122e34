"""Licence detection by canonical digest.

Texts are canonicalized, loosely following the SPDX matching guidelines, and their digests are
joined to those of known licences. Only a whole document, paragraph or line can match, which avoids
false positives from a licence with a modified clause or a sentence that merely mentions one.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.corpus import (
    content_digest,
    document_id,
    bind_once,
    row_key,
    materialize,
    text_or_empty,
)
from roomtide.llm.licence_catalogue import LONG_LICENCE_DIGESTS, iter_known_licences
from roomtide.operators.balanced import lookup_join, salt
from roomtide.sources.paths import HadoopPath
from roomtide.workspace import create_work_folder

# Equivalent spellings in licence texts, as they appear after removing spaces and punctuation.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "noderivs": "noderivatives",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "whilst": "while",
}

_LINE_START_PATTERN = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_PATTERN = r"(?:copyright[ \t:]*(?:\(c\)|©|[<\[{\d])|©|\(c\)[ \t]*\d).*?(?=all rights reserved|$)"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)][ \t]"
_IGNORED_CHARS_PATTERN = r"[^a-z\p{L}\p{N}\n& ]+"


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect licences per document, returning ``doc_id``, sorted ``licences`` and ``is_licence``.

    ``is_licence`` is true if the whole document matches a licence. Each ``catalogue`` row has a
    ``licence`` and either a ``text`` or a hex-encoded ``digest`` from ``canonical_digest``. The
    default is ``build_default_catalogue``. A text listed under several licences matches them all.

    Null and empty texts match no licences, and texts are never truncated. Rows are deduplicated
    by id and text, and ids may be null. Other columns are ignored, and empty input returns no
    rows.
    """
    catalogue = (
        build_default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    precomputed_digest = (
        F.unhex("digest") if "digest" in catalogue.columns else F.lit(None)
    )
    entry_digest = F.coalesce(
        precomputed_digest, canonical_digest(text_or_empty())
    ).alias("digest")
    known_digests = catalogue.select("licence", entry_digest).filter(
        F.col("digest") != content_digest(F.lit(""))
    )

    segments = docs.select(document_id(), row_key(), "text").select(
        "doc_id",
        "row_key",
        F.posexplode(
            bind_once(_normalize_text(text_or_empty()), _split_segments)
        ).alias("at", "unit"),
    )
    digests = segments.withColumn(
        "digest", content_digest(_canonicalize(F.col("unit")))
    ).drop("unit")
    joined = lookup_join(
        digests,
        materialize(known_digests.distinct()),
        ["digest"],
        salt("row_key"),
        "left",
    )
    is_full_text = F.col("at") == 0
    is_match = F.isnotnull("licence")
    return (
        joined.filter(is_full_text | is_match)
        .groupBy("doc_id", "row_key")
        .agg(
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.bool_or(is_full_text & is_match).alias("is_licence"),
        )
        .drop("row_key")
    )


def canonical_digest(text: Column) -> Column:
    """Return the 16-byte digest of the canonicalized text, used as the catalogue join key."""
    return content_digest(_canonicalize(_normalize_text(text)))


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build a catalogue of 17 common full licences, plus headers and notices for about 30."""
    path = HadoopPath(spark, create_work_folder(spark, "licences")) / "catalogue.json"
    entries = [
        {"licence": licence, "text": text} for licence, text in iter_known_licences()
    ]
    entries += [
        {"licence": licence, "digest": digest}
        for licence, digest in LONG_LICENCE_DIGESTS
    ]
    path.create_text("\n".join(map(json.dumps, entries)))
    return spark.read.json(str(path), "licence string, text string, digest string")


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of ``<identifier>.txt`` files, as in the SPDX licence list.

    Other files are ignored. Union the result with ``build_default_catalogue`` to also match
    headers and notices.
    """
    texts = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    # File names are percent-encoded. Escape literal plus signs so they are not decoded as spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    entries = texts.select(F.regexp_replace(file_name, r"\.txt$", ""), "value").toDF(
        "licence", "text"
    )
    return entries.withColumn("digest", F.lower(F.hex(canonical_digest(F.col("text")))))


def _normalize_text(text: Column) -> Column:
    """Lowercase each line and strip copyright notices, list markers, punctuation and spaces."""
    stripped = F.regexp_replace(
        F.lower(text),
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    return F.replace(F.regexp_replace(stripped, _IGNORED_CHARS_PATTERN, ""), F.lit(" "))


def _split_segments(plain: Column) -> Column:
    """Return the distinct segments: the full text first, then its paragraphs and lines."""
    return F.array_distinct(
        F.concat(F.array(plain), F.split(plain, "\n\n"), F.split(plain, "\n"))
    )


def _canonicalize(plain: Column) -> Column:
    canonical = F.replace(plain, F.lit("\n"))
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(replacement))
    return canonical
