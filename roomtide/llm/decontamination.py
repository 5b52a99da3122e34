"""Detect benchmark contamination in documents using MinHash containment search.

The Jaccard similarity of a short item and a long document is tiny, even if the document contains
the whole item, so this module uses containment instead. Each of an item's smallest shingle hashes
appears in a document with probability equal to the containment, regardless of document length.

Items are partitioned by size, and each partition uses the shortest bottom-k sketch that its upper
size bound allows (based on Zhu et al., "LSH Ensemble", 2016). Documents that match a sketch value
are then verified against the full shingle sets. A fixed-size Bloom filter drops nearly all other
hashes before the shuffle, regardless of corpus size.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm.corpus import (
    content_digest,
    document_id,
    row_key,
    materialize,
    text_or_empty,
    exclude_documents,
    word_shingles,
)
from roomtide.operators.balanced import (
    lookup_join,
    salt,
    spread_join,
    with_group_totals,
)
from roomtide.workspace import scratch_folder

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.5
# A shingle shared by more than this many items is treated as template text.
TEMPLATE_ITEMS = 8

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_PARTITION_RATIO = 1.25
_FALSE_NEGATIVE_RATE = 1e-9
# Maximum number of 64-bit words in the Bloom filter, which caps its broadcast at 16 MB of rows.
_FILTER_WORDS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find document and benchmark item pairs whose containment is at least ``min_containment``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Returns ``doc_id``, ``item_id``, the
    item's ``n_shingles``, ``n_shared``, their ratio ``containment``, and the document's
    ``row_key``. Matching ignores case, whitespace and punctuation. Short items have no false
    negatives; for long items the false negative rate is below one in a billion.

    Texts with fewer than ``shingle_words`` words, including null and empty ones, never match.
    Texts are never truncated. Duplicate documents are reported once per row, duplicate items are
    deduplicated, and ids may be null. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    shingles = F.array_distinct(_extract_shingles(shingle_words))
    items = benchmark.select(
        "item_id", F.sort_array(shingles).alias("shingles")
    ).distinct()
    texts = docs.select(document_id(), row_key(), "text")
    with scratch_folder(docs.sparkSession) as folder:
        items = materialize(
            items.withColumn("item", content_digest(F.concat_ws("\n", "shingles"))),
            folder,
        )
        unique_items = (
            items.filter(F.size("shingles") > 0).select("item", "shingles").distinct()
        )
        sketches = materialize(sketch_items(unique_items, min_containment), folder)

        doc_hashes = _apply_bloom_filter(
            _explode_hashed_shingles(texts, shingle_words), sketches
        ).drop("shingle")
        hits = lookup_join(doc_hashes, sketches, ["hash"], salt("row_key"))
        candidates = materialize(hits.select("row_key", "item").distinct(), folder)
        candidate_docs = materialize(
            texts.join(candidates, "row_key", "left_semi"), folder
        )

        scored = _compute_containment(
            candidates, candidate_docs, unique_items, shingle_words
        )
        matches = scored.filter(F.col("containment") >= min_containment)
        matches_with_ids = spread_join(
            matches, items.select("item", "item_id"), ["item"], salt("row_key")
        )
        contaminated = candidate_docs.join(matches_with_ids, "row_key")
        return materialize(
            contaminated.select(
                "doc_id", "item_id", "n_shingles", "n_shared", "containment", "row_key"
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, min_containment, shingle_words)
    )


def sketch_items(items: DataFrame, min_containment: float) -> DataFrame:
    """Build a bottom-k sketch of each ``item``'s ``shingles``, with k based on its size partition.

    A matching document can lack only a bounded number of an item's shingles, so a sketch with one
    more value than that guarantees a hit. Long items need far fewer values to meet the target
    false negative rate.

    Template shingles rank last and are used only if a document could match on them alone.
    Otherwise every page with a common instruction would be checked against every item with it.
    """
    hash_counts = with_group_totals(
        _explode_item_hashes(items), "hash", "item", sharers=F.count("*")
    )
    template_freq = F.when(
        F.col("sharers") > TEMPLATE_ITEMS, F.col("sharers")
    ).otherwise(0)
    item_window = Window.partitionBy("item")
    ranked = hash_counts.withColumns(
        {
            "rank": F.row_number().over(item_window.orderBy(template_freq, "hash")),
            "size": F.count("*").over(item_window),
            "own": F.count_if(template_freq == 0).over(item_window),
        }
    )
    size, n_non_template = F.col("size"), F.col("own")
    partition = F.ceil(F.log(_PARTITION_RATIO, size))
    upper_size = F.ceil(F.pow(F.lit(_PARTITION_RATIO), partition))
    guaranteed_k = upper_size - F.floor(upper_size * min_containment) + 1
    # The epsilon prevents floating-point error from requiring one shingle too many.
    max_missing = size - F.greatest(F.ceil(size * min_containment - 1e-6), F.lit(1))
    miss_probability = F.greatest(
        F.try_divide(max_missing, n_non_template), F.lit(_FALSE_NEGATIVE_RATE)
    )
    probabilistic_k = F.when(
        max_missing < n_non_template,
        F.ceil(math.log(_FALSE_NEGATIVE_RATE) / F.log(miss_probability)),
    )
    sketch_size = F.least(
        guaranteed_k, probabilistic_k, F.greatest(n_non_template, max_missing + 1)
    )
    return ranked.filter(F.col("rank") <= sketch_size).select("item", "hash")


def _compute_containment(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Compute the exact ``containment`` of each candidate pair that shares a shingle.

    Shingles are exploded before the join, so a page that lists a whole benchmark is read once
    rather than once per item, and its comparisons are distributed across all tasks.
    """
    item_shingles = spread_join(candidates, items, ["item"], salt("row_key")).select(
        "row_key",
        "item",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    doc_shingles = _apply_bloom_filter(
        _explode_hashed_shingles(texts, width), _explode_item_hashes(items)
    )
    return (
        item_shingles.join(
            doc_shingles.drop("hash").distinct(), ["row_key", "shingle"], "left_semi"
        )
        .groupBy("row_key", "item", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    )


def _apply_bloom_filter(rows: DataFrame, target_hashes: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` is in ``target_hashes``, plus a few false positives.

    Uses a blocked Bloom filter in which each hash sets three bits of a single word.
    """
    word_index = F.pmod("hash", F.lit(_FILTER_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in (40, 46, 52)
        )
    )
    bloom_filter = target_hashes.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _explode_item_hashes(items: DataFrame) -> DataFrame:
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    return items.select("item", F.explode(hashes).alias("hash"))


def _explode_hashed_shingles(texts: DataFrame, width: int) -> DataFrame:
    exploded = texts.select(
        "row_key", F.explode(_extract_shingles(width)).alias("shingle")
    )
    return exploded.withColumn("hash", F.xxhash64("shingle"))


def _extract_shingles(width: int) -> Column:
    return word_shingles(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0), width
    )
