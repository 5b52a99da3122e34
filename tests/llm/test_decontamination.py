import random
import re

import pytest

from roomtide.llm import decontamination
from roomtide.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    sketch_items,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, edge_case_rows, random_text


def benchmark(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def brute_force(rows, items):
    shingled_items = [(item_id, shingles(text)) for item_id, text in set(items)]
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item_shingles in shingled_items:
            if item_shingles and 2 * (
                overlap := len(doc_shingles & item_shingles)
            ) >= len(item_shingles):
                yield doc_id, item_id, len(item_shingles), overlap, overlap / len(
                    item_shingles
                )


def test_matches_brute_force_across_item_sizes(spark, no_broadcasts):
    rng = random.Random(3)
    items = [
        (n, random_text(f"item {n}", size))
        for n, size in enumerate([*range(5, 60), 400, 3000])
    ]
    rows = edge_case_rows()
    for n, text in items:
        words = text.split()
        threshold_words = 4 + (len(words) - 3) // 2
        for variant, size in enumerate(
            [threshold_words - 1, threshold_words, len(words)]
        ):
            excerpt = ",\n".join(words[:size]).upper()
            prefix = random_text(n, rng.randint(0, 300))
            rows.append((3 * n + variant, f"{prefix} {excerpt}. {random_text(-n, 9)}"))
    rows.append((800, f"{random_text('haystack', 30_000)} {items[3][1]}"))
    items += [
        (70, None),
        (71, ""),
        (72, "only four words here"),
        items[9],
        (73, items[9][1]),
    ]
    items += [(None, random_text("twice", 20)), (74, random_text("no id", 20))]
    matches = find_contamination(make_corpus(spark, rows), benchmark(spark, items))
    result = matches.drop("row_key").collect()
    assert_same_rows(result, brute_force(rows, items))
    assert {row.doc_id for row in result if row.item_id == 3} == {10, 11, 800}


def test_sketches_include_template_only_when_it_alone_meets_threshold(spark):
    template = [f"template {n}" for n in range(20)]
    rows = [
        (n_unique, [*template, *(f"{n_unique} {n}" for n in range(n_unique))])
        for n_unique in range(19, 90)
    ]
    sketches = sketch_items(
        spark.createDataFrame(rows, "item long, shingles array<string>"), 0.5
    )
    shared_hashes = sketches.groupBy("hash").count().filter("count > 1")
    assert_same_rows(
        sketches.join(shared_hashes, "hash").select("item"), [(19,), (20,)]
    )


def test_templated_items_match_brute_force_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_FILTER_WORDS", 4)
    template = random_text("template", 44)
    items = [(n, f"{template} {random_text(n, n)}") for n in range(200)]
    rows = [(n, f"{random_text(-n, 30)} {template}") for n in range(1, 20)]
    rows += [
        (100 + n, " ".join(text.split()[: 4 + (41 + n) // 2])) for n, text in items[::7]
    ]
    rows.append((0, "\n".join(text for _, text in items)))
    matches = find_contamination(make_corpus(spark, rows), benchmark(spark, items))
    assert_same_rows(matches.drop("row_key"), brute_force(rows, items))


def test_drop_contaminated_preserves_clean_documents_and_columns(spark):
    item = random_text(1, 20)
    docs = make_corpus(spark, [(1, f"before {item} after"), *edge_case_rows()])
    result = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "text"), edge_case_rows())


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, random_text(1, 9))]), ([(1, random_text(1, 9))], [])]
)
def test_empty_input_returns_no_rows(spark, rows, items):
    assert (
        find_contamination(make_corpus(spark, rows), benchmark(spark, items)).count()
        == 0
    )
