import random

import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm import near_duplicates
from roomtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from roomtide.llm.set_sketch import estimate_jaccard, merge_sketches, sketch_sets
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, edge_case_rows, random_text


def brute_force(rows, width):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                left
                and labels[i] != labels[j]
                and 100 * len(left & right) >= 80 * len(left | right)
            ):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def random_hashes(seed, size):
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    hashes = random_hashes(1, 700)
    left, right, empty = sketch_sets(
        np.append(hashes[:3], hashes[1:]), np.array([3, 699, 0])
    )
    assert np.array_equal(
        merge_sketches(left, right), sketch_sets(hashes, np.array([700]))[0]
    )
    assert not empty.any()


@pytest.mark.parametrize(("common", "own"), [(8, 1), (800, 100), (300, 350)])
def test_jaccard_estimates_are_unbiased_and_within_error_margin(common, own):
    estimates = []
    for seed in range(200):
        hashes = random_hashes(seed, common + 2 * own)
        sizes = np.array([common + own] * 2)
        pair = sketch_sets(np.append(hashes[:-own], hashes[own:]), sizes)
        estimates += estimate_jaccard(pair[0], sizes[0], pair[1:], sizes[1:]).tolist()
    expected = common / (common + 2 * own)
    assert np.mean(estimates) == pytest.approx(expected, abs=0.01)
    assert np.std(estimates) < 1.15 * np.sqrt(expected * (1 - expected) / 160)


def test_components_match_brute_force_at_threshold_and_on_edge_cases(spark):
    words = random_text(1, 13).split()
    chain = random_text(2, 400).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:11])),
        (3, " ".join(words[3:])),
        *enumerate(["Two words", "two\nWORDS", "two words more", "É", "é"], 4),
        *((50 - step, " ".join(chain[9 * step :][:100])) for step in range(30)),
        *edge_case_rows(),
        (None, random_text("twice", 60)),
    ]
    result = (
        find_near_duplicates(make_corpus(spark, rows), SimilarityConfig(4))
        .drop("row_key")
        .collect()
    )
    assert_same_rows(result, brute_force(rows, 4))
    component_by_doc = {row.doc_id: row.component_id for row in result}
    assert [component_by_doc[doc_id] for doc_id in (2, 3, 5, 6, 8, 50)] == [
        1,
        3,
        4,
        6,
        8,
        21,
    ]


def test_skewed_buckets_preserve_edges_with_small_blocks(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(near_duplicates, "MEETING_SHINGLES", 12_000)
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 10)
    base = random_text("base", 150)
    header = random_text("header", 100)
    texts = [mutate_text(base, 1 + n % 6, n) for n in range(100)]
    texts += [f"{header} {random_text(n, 8 + n % 40)}" for n in range(100)]
    texts += [f"{text} more" for text in texts[::7]] + [base.upper()] * 100
    rows = list(enumerate(texts))
    result = find_near_duplicates(make_corpus(spark, rows)).drop("row_key")
    assert_same_rows(result, brute_force(rows, 5))


def test_edges_are_preserved_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEETING_SHINGLES", 400)
    base = random_text("base", 150)
    rows = [(n, mutate_text(base, 1 + n % 5, n)) for n in range(120)]
    result = find_near_duplicates(make_corpus(spark, rows)).drop("row_key")
    assert_same_rows(result, brute_force(rows, 5))


def test_candidates_just_below_threshold_skip_pairwise_comparison(monkeypatch):
    base = random_text("base", 400)
    config = SimilarityConfig(4)
    comparison_counts = []
    texts = [mutate_text(base, 9, n) for n in range(200)]
    texts.append(f"{texts[0]} more")
    nodes = list(range(len(texts)))
    batch = pa.record_batch(
        {"doc_id": nodes, "row_key": nodes, "text": pa.array(texts, pa.binary())}
    )
    sketches = list(near_duplicates._sketch_partition([batch], config))
    columns = {
        "node": nodes,
        "component": nodes,
        "n_shingles": [size for block in sketches for size in block[2]],
        "registers": [registers for block in sketches for registers in block[4]],
        "text": batch["text"].to_pylist(),
    }
    side_flags = {"host": [True] * len(nodes) + [False] * len(nodes)}
    candidates = pa.table(
        {name: values * 2 for name, values in columns.items()} | side_flags
    )

    def estimate_jaccard_spy(sketch, size, other_sketches, other_sizes):
        comparison_counts.append(len(other_sketches))
        return estimate_jaccard(sketch, size, other_sketches, other_sizes)

    monkeypatch.setattr(near_duplicates, "estimate_jaccard", estimate_jaccard_spy)
    assert list(near_duplicates._find_new_edges(candidates, config)) == [(0, 200)]
    assert sum(comparison_counts) == 1


@pytest.mark.parametrize("share", [0.05, 0.5, 0.95, 1.0])
def test_overlaps_are_counted_exactly(share):
    rng = np.random.default_rng(0)
    hashes = np.sort(random_hashes(2, 300))
    sets = [hashes[rng.random(300) < share] for _ in range(30)]
    count_overlaps = near_duplicates._build_overlap_counter(sets[:20])
    for probe in sets:
        assert count_overlaps(probe).tolist() == [
            len(set(probe) & set(other)) for other in sets[:20]
        ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(3, 200)
    rows = [
        (2, text),
        (1, mutate_text(text, 1, 0)),
        (3, "a"),
        (3, "a"),
        (4, None),
        (5, ""),
    ]
    docs = make_corpus(spark, [*rows, (6, "tied id"), (6, "TIED ID"), (7, "tied id")])
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted(row.doc_id for row in result.collect()) == [1, 3, 4, 5, 6, 6]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus(spark, [])).count() == 0
