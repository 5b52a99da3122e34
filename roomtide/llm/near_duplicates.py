"""Near-duplicate detection using SetSketch registers, LSH banding and connected components.

Texts with the same shingle set form one *node*, and nodes that match on a band of registers share
a *bucket*. Candidate pairs are never materialized. Instead, nodes are grouped into bounded-size
*comparison blocks* (the ``meeting`` column), where pairs are filtered by estimated Jaccard
similarity, verified on their full sets, and emitted only if they connect different components.

1. Compare each node with the pivots of its buckets, which connects a cluster of duplicates in
   linear time.
2. In buckets that still span multiple components, compare nodes outside the largest component with
   all others. Every pair that shares a band is therefore either compared or already connected.
3. Before step 2, prune nodes from oversized buckets if they provably have too many unique shingles
   to reach the threshold, such as pages that share only a header.
4. In blocks with more pairs than nodes, count shared hashes in bulk. Edited copies of one text are
   too close to the threshold to reject by estimate, and too numerous to verify pair by pair.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm.blocks import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    iter_text_blocks,
)
from roomtide.llm.corpus import (
    document_id,
    pack_with_row_key,
    row_key,
    materialize,
    text_or_empty,
)
from roomtide.llm.set_sketch import REGISTERS, estimate_jaccard, sketch_sets
from roomtide.models.components import (
    compute_component_labels,
    relabel_edges,
    apply_labels,
)
from roomtide.operators.balanced import lookup_join, salt, with_group_totals
from roomtide.workspace import scratch_folder

# Target shingle count for each side of a comparison block, including a fixed overhead per node.
MEETING_SHINGLES = 1 << 16
# Each side can grow by up to this factor to fit all query nodes, because candidate nodes are
# shuffled once per block of queries.
COMPARISON_GROWTH_FACTOR = 16
CROWDED_BUCKET = 256

_MEMBER_COLUMNS = ("node", "component", "n_shingles")
_MEMBER_OVERHEAD_SHINGLES = 400
_CANDIDATES_PER_BATCH = 32
_BLOCK_BYTES = 1 << 17
_FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class SimilarityConfig:
    """Word shingle size and minimum Jaccard similarity (``percent``) for near duplicates."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 10 to 100")

    @property
    def band_width(self) -> int:
        """The widest LSH band with a false negative rate below 1 in 100,000 at the threshold."""
        return max(
            width
            for width in range(1, REGISTERS + 1)
            if REGISTERS % width == 0
            and (1 - (self.percent / 100) ** width) ** (REGISTERS // width)
            < _FALSE_NEGATIVE_RATE
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimate for exact verification: six standard errors below the threshold."""
        threshold = self.percent / 100
        return threshold - 6 * math.sqrt(threshold * (1 - threshold) / REGISTERS)

    def links(
        self, overlap: int | np.ndarray, total: int | np.ndarray
    ) -> bool | np.ndarray:
        """Check the Jaccard threshold given two sets' intersection size and sum of sizes."""
        return 100 * overlap >= self.percent * (total - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size forms a single shingle. The similarity threshold is inclusive. Each component is
    identified by its minimum id, and rows with that id are kept.

    A null or blank text has no shingles and forms its own component. Texts are never truncated.
    Duplicate rows are all returned with the same result. A row with a null id is matched normally,
    but kept only if every id in its component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = docs.select(
        document_id(), row_key(), text_or_empty().cast("binary").alias("text")
    )
    schema = (
        "doc_id long, row_key binary, n_shingles long, wording binary, registers binary"
    )
    with scratch_folder(docs.sparkSession) as folder:
        sketch = partial(_sketch_partition, similarity=similarity)
        sketches = materialize(map_batches(texts, sketch, schema), folder)
        nodes = (
            sketches.filter("n_shingles > 0")
            .groupBy("wording", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"))
        )
        nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id()), folder
        )

        assignments = nodes.select(
            "wording", "least_id", F.col("node").alias("component")
        )
        for labels in _label_components(nodes, texts, similarity, folder):
            assignments = apply_labels(assignments, "component", labels, "wording")
        component_ids = with_group_totals(
            assignments, "component", "wording", component_id=F.min("least_id")
        )
        component_ids = materialize(
            component_ids.select("wording", "component_id"), folder
        )

        component = F.coalesce("component_id", "doc_id")
        rows = sketches.drop("registers")
        result = lookup_join(rows, component_ids, ["wording"], salt("row_key"), "left")
        is_kept = F.col("doc_id").eqNullSafe(component).alias("kept")
        return materialize(
            result.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_kept,
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Among duplicate rows, an arbitrary one is kept. If the minimum id has multiple distinct texts
    in the component, all of them are kept.
    """
    retained_keys = (
        find_near_duplicates(docs, similarity).filter("kept").select("row_key")
    )
    retained_docs = pack_with_row_key(docs).join(retained_keys, "row_key", "left_semi")
    return retained_docs.dropDuplicates(["row_key"]).select("row.*")


def _label_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return node labels from the pivot pass and a mapping from those labels to final labels."""
    band_bytes = 2 * similarity.band_width
    bands = [
        F.xxhash64(F.substring("registers", offset + 1, band_bytes), F.lit(offset))
        for offset in range(0, 2 * REGISTERS, band_bytes)
    ]
    banded = nodes.select(
        "node", "n_shingles", F.explode(F.array(bands)).alias("bucket")
    )
    has_multiple_nodes = F.col("n") > 1
    members = with_group_totals(
        banded,
        "bucket",
        "node",
        has_multiple_nodes,
        n=F.count("*"),
        pivot=F.min("node"),
    )
    members = materialize(members, folder)
    node_data = nodes.join(members.select("node").distinct(), "node").join(
        texts, "row_key"
    )
    node_data = materialize(
        node_data.dropDuplicates(["row_key"]).select("node", "registers", "text"),
        folder,
    )

    members = members.withColumn("component", F.col("node"))
    is_pivot = F.col("node") == F.col("pivot")
    pivot_groups = members.select(
        F.col("pivot").alias("group"), is_pivot.alias("host"), *_MEMBER_COLUMNS
    )
    labels = compute_component_labels(
        _compare_groups(
            materialize(pivot_groups.distinct(), folder), node_data, similarity
        )
    )

    unresolved = members.filter(~is_pivot & (F.col("n") > 2)).select(
        "bucket", *_MEMBER_COLUMNS
    )
    unresolved = materialize(
        _find_unresolved_buckets(
            apply_labels(unresolved, "component", labels, "bucket")
        ),
        folder,
    )
    unresolved = _prune_low_overlap_nodes(unresolved, node_data, similarity, folder)
    edges = _compare_groups(
        materialize(_build_comparison_groups(unresolved, folder), folder),
        node_data,
        similarity,
    )
    return labels, compute_component_labels(relabel_edges(edges, labels))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components, with the bucket size as ``n``."""
    spans_components = F.min("component") != F.max("component")
    return with_group_totals(
        members,
        "bucket",
        "node",
        F.col("mixed"),
        mixed=spans_components,
        n=F.count("*"),
    )


def _prune_low_overlap_nodes(
    members: DataFrame, node_data: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Drop nodes from oversized buckets if they share too few shingles with other components."""
    is_oversized = F.col("n") > CROWDED_BUCKET
    if members.filter(is_oversized).isEmpty():
        return members
    nodes_to_check = (
        members.filter(is_oversized)
        .select(*_MEMBER_COLUMNS)
        .distinct()
        .join(node_data, "node")
    )
    emit_hashes = partial(_emit_shingle_hashes, similarity=similarity)
    schema = "node long, component long, n_shingles long, shingle long"
    shingles = map_batches(nodes_to_check, emit_hashes, schema)
    spans_components = F.min("component") != F.max("component")
    eligible_nodes = (
        with_group_totals(
            materialize(shingles, folder),
            "shingle",
            "node",
            F.col("foreign"),
            foreign=spans_components,
        )
        .groupBy("node", "n_shingles")
        .count()
        .filter(100 * F.col("count") >= similarity.percent * F.col("n_shingles"))
    )
    remaining = members.filter(is_oversized).join(eligible_nodes, "node", "left_semi")
    return materialize(members.filter(~is_oversized).unionByName(remaining), folder)


def _build_comparison_groups(members: DataFrame, folder: str) -> DataFrame:
    """Assign bucket members to the query and candidate sides of comparison groups.

    Every member is a candidate. Members outside their bucket's largest component are also queries
    (``host`` is true). Buckets with identical members, which are common across bands, are
    deduplicated into one group.
    """
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.max(F.struct("size", "component")).component.alias("largest"),
            F.bit_xor("group").alias("group"),
        )
    )
    buckets = materialize(buckets.filter("components > 1"), folder)
    sides = F.array_distinct(
        F.array(F.lit(False), F.col("component") != F.col("largest"))
    )
    group_members = lookup_join(members, buckets, ["bucket"], salt("node"))
    return group_members.select(
        "group", F.explode(sides).alias("host"), *_MEMBER_COLUMNS
    ).distinct()


def _compare_groups(
    group_members: DataFrame, node_data: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges within each group by comparing its queries and candidates block by block."""
    is_query = F.col("host")

    def count_blocks(side: Column) -> Column:
        max_capacity = F.lit(COMPARISON_GROWTH_FACTOR * MEETING_SHINGLES)
        weight = F.least(F.col("n_shingles") + _MEMBER_OVERHEAD_SHINGLES, max_capacity)
        capacity = F.least(
            F.greatest(F.sum(F.when(is_query, weight)), F.lit(MEETING_SHINGLES)),
            max_capacity,
        )
        return F.ceil(F.sum(F.when(side, weight)) / capacity)

    def select_by_side(query_col: str, candidate_col: str) -> Column:
        return F.when(is_query, F.col(query_col)).otherwise(F.col(candidate_col))

    block_assignments = (
        with_group_totals(
            group_members,
            "group",
            "node",
            hosts=count_blocks(is_query),
            guests=count_blocks(~is_query),
        )
        .withColumn(
            "own", F.pmod(F.xxhash64("node"), select_by_side("hosts", "guests"))
        )
        .withColumn(
            "met",
            F.explode(F.sequence(F.lit(0), select_by_side("guests", "hosts") - 1)),
        )
        .withColumn(
            "meeting",
            F.xxhash64(
                "group", select_by_side("own", "met"), select_by_side("met", "own")
            ),
        )
    )

    def compare_block(block: pa.Table) -> pa.Table:
        edges = np.array(list(_find_new_edges(block, similarity)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"id": edges[:, 0], "other": edges[:, 1]})

    block_rows = block_assignments.select("meeting", "host", *_MEMBER_COLUMNS).join(
        node_data, "node"
    )
    return block_rows.groupBy("meeting").applyInArrow(
        compare_block, "id long, other long"
    )


def _find_new_edges(
    block: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the pairs in a comparison block that pass the band, estimate and exact checks.

    Candidates are processed in batches, skipping those already connected to the query node.
    """
    node_ids, sizes = (block[name].to_numpy() for name in ("node", "n_shingles"))
    components = block["component"].to_numpy().copy()
    packed = b"".join(block["registers"].to_pylist())
    registers = np.frombuffer(packed, "<u2").reshape(-1, REGISTERS)
    bands = registers.view(f"S{2 * similarity.band_width}")

    @lru_cache(maxsize=8)
    def get_shingles(row_index: int) -> set[tuple[bytes, ...]]:
        words = _words(block["text"][row_index].as_py())
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(similarity.shingle_words, len(words)))
                )
            )
        )

    def filter_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[(bands[candidates] == bands[query]).any(axis=1)]
        if not len(candidates):
            return candidates
        estimates = estimate_jaccard(
            registers[query], sizes[query], registers[candidates], sizes[candidates]
        )
        n_passing = np.count_nonzero(estimates >= similarity.least_estimate)
        return candidates[np.argsort(-estimates)[:n_passing]]

    for query, pending in _find_candidates(block, similarity):
        while len(pending := pending[components[pending] != components[query]]):
            candidates, pending = (
                pending[:_CANDIDATES_PER_BATCH],
                pending[_CANDIDATES_PER_BATCH:],
            )
            for candidate in filter_candidates(query, candidates):
                if components[candidate] == components[query]:
                    continue
                overlap = len(get_shingles(query) & get_shingles(candidate))
                if similarity.links(overlap, sizes[query] + sizes[candidate]):
                    components[components == components[candidate]] = components[query]
                    yield node_ids[query], node_ids[candidate]


def _find_candidates(
    block: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's row index and candidate indices, pruned by an upper bound on overlap."""
    sizes, is_query = (block[name].to_numpy() for name in ("n_shingles", "host"))
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    if len(queries) * len(candidates) > len(sizes):
        text_blocks = iter_text_blocks(
            block.select(["text"]).to_batches(), _BLOCK_BYTES
        )
        text_batches = (text_block["text"].to_pylist() for text_block in text_blocks)
        shingle_sets = [
            hashes
            for texts in text_batches
            for hashes in _hash_shingle_sets(texts, similarity.shingle_words)
        ]
        count_overlaps = _build_overlap_counter(
            [shingle_sets[candidate] for candidate in candidates]
        )
        upper_bounds = (count_overlaps(shingle_sets[query]) for query in queries)
    else:
        upper_bounds = (
            np.minimum(sizes[query], sizes[candidates]) for query in queries
        )
    for query, max_overlap in zip(queries, upper_bounds):
        yield query, candidates[
            similarity.links(max_overlap, sizes[query] + sizes[candidates])
        ]


def _build_overlap_counter(
    shingle_sets: Sequence[np.ndarray],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes a set's intersection size with each of ``shingle_sets``.

    Only each set's delta is indexed: its symmetric difference from the hashes found in a majority
    of the sets. Two sets differ exactly where their deltas do, so text common to all of them adds
    no per-pair cost.
    """
    unique_hashes, frequencies = np.unique(
        np.concatenate(shingle_sets), return_counts=True
    )
    compute_delta = partial(
        np.setxor1d,
        unique_hashes[2 * frequencies > len(shingle_sets)],
        assume_unique=True,
    )
    deltas = [compute_delta(hashes) for hashes in shingle_sets]
    set_sizes, delta_sizes = (
        np.array([len(hashes) for hashes in group]) for group in (shingle_sets, deltas)
    )
    index = np.concatenate(deltas)
    order = np.argsort(index)
    index, set_ids = (
        index[order],
        np.repeat(np.arange(len(shingle_sets)), delta_sizes)[order],
    )

    def count_overlaps(hashes: np.ndarray) -> np.ndarray:
        query_delta = compute_delta(hashes)
        starts, ends = (
            np.searchsorted(index, query_delta, side) for side in ("left", "right")
        )
        delta_overlaps = np.bincount(
            set_ids[concat_ranges(starts, ends - starts)], minlength=len(set_sizes)
        )
        n_differing = len(query_delta) + delta_sizes - 2 * delta_overlaps
        return (len(hashes) + set_sizes - n_differing) // 2

    return count_overlaps


def _sketch_partition(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        shingle_sets = _hash_shingle_sets(
            block["text"].to_pylist(), similarity.shingle_words
        )
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        fingerprints = [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
        registers = [
            row.tobytes() for row in sketch_sets(np.concatenate(shingle_sets), sizes)
        ]
        yield block["doc_id"], block["row_key"], sizes, fingerprints, registers


def _emit_shingle_hashes(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        shingle_sets = _hash_shingle_sets(
            block["text"].to_pylist(), similarity.shingle_words
        )
        row_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
        )
        yield *(
            block[name].take(row_indices) for name in _MEMBER_COLUMNS
        ), np.concatenate(shingle_sets).view(np.int64)


def _words(text: bytes) -> list[bytes]:
    """Lowercase and split text, deliberately using the ASCII-only ``bytes`` methods."""
    return text.lower().split()


def _hash_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    # Pad short texts with empty words so that they produce one shingle.
    padded = [
        words and words + [b""] * (width - len(words)) for words in map(_words, texts)
    ]
    offsets = lengths_to_offsets([len(words) for words in padded])
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain(*padded, [b""] * width)), np.uint64
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + word_hashes[offset : offset + len(hashes)])
    sorted_hashes = (
        np.sort(hashes[start : max(start, end - width + 1)])
        for start, end in zip(offsets, offsets[1:])
    )
    return [
        np.append(values[:-1][values[:-1] != values[1:]], values[-1:])
        for values in sorted_hashes
    ]
