import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import repeats
from roomtide.llm.repeats import find_repeated_spans, remove_repeated_spans
from roomtide.llm.suffix_array import Shard
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, edge_case_rows, random_text


def brute_force(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ngram_counts = Counter(
        t[i : i + width] for _, t in texts for i in range(len(t) - width + 1)
    )
    for doc_id, text in texts:
        mask = [False] * len(text)
        for i in range(len(text) - width + 1):
            if ngram_counts[text[i : i + width]] > 1:
                mask[i : i + width] = [True] * width
        spans = [
            list(run)
            for is_dup, run in groupby(range(len(text)), mask.__getitem__)
            if is_dup
        ]
        retained = bytes(byte for byte, is_dup in zip(text, mask) if not is_dup)
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in spans], retained


def collect_results(df):
    return [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), min_size=8, max_size=120
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(chunks):
    text = b"".join(chunks)
    order = sorted(range(len(text)), key=lambda i: text[i:])
    shard = Shard([text], 8)
    assert shard.suffixes.tolist() == order
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
    ]
    assert shard.common_prefixes().tolist() == [0, *lcp_lengths]


def test_spans_match_brute_force_at_min_length_and_on_edge_cases(spark):
    ascii_text = random_text(1, 400).replace("é", "e").replace("ü", "u")
    exact = ascii_text[:200]
    short = ascii_text[300:499]
    split_text = ascii_text[600:900]
    rows = [
        *enumerate(
            [
                f"1{exact}1",
                f"2{exact}2",
                f"3{short}3",
                f"4{short}4",
                "x" * 200,
                "y" * 201,
            ]
        ),
        (10, split_text[:150]),
        (11, split_text[150:]),
        (12, split_text),
        (
            13,
            f"{random_text(2, 50)} <> {random_text(3, 20_000)} <> {random_text(2, 50)}",
        ),
        (14, "ab" * 70_000),
        *edge_case_rows(),
    ]
    result = collect_results(find_repeated_spans(make_corpus(spark, rows)))
    assert_same_rows(result, brute_force(rows, 200))
    spans = {row[0]: row[2] for row in result}
    assert [spans[doc_id] for doc_id in (0, 2, 4, 5, 12)] == [
        [(1, 201)],
        [],
        [],
        [(0, 201)],
        [],
    ]


def test_frequent_boilerplate_is_repartitioned_by_longer_anchors(spark, monkeypatch):
    rng = random.Random(5)
    boilerplate = "all the pages share this very line"
    rows = [
        (
            n,
            "".join(rng.choices("abc", k=30))
            + boilerplate
            + "".join(rng.choices("abc", k=30)),
        )
        for n in range(400)
    ]
    rows += [(400 + n, random_text("copy", 30)) for n in range(200)]
    calls, original = [], repeats._repeats
    monkeypatch.setattr(
        repeats, "_repeats", lambda *args: calls.append(1) or original(*args)
    )
    result = find_repeated_spans(
        make_corpus(spark, rows), min_length=36, shard_bytes=400
    )
    assert_same_rows(collect_results(result), brute_force(rows, 36))
    assert len(calls) == 3


def test_span_removal_preserves_valid_utf8_and_columns(spark):
    passage = random_text(4, 60)
    # The characters bordering both copies share a UTF-8 byte, so span boundaries fall mid-character.
    rows = list(
        enumerate([f"aé{passage}éb", f"c©{passage}èd", passage, None, "", "ok"], 1)
    )
    docs = make_corpus(spark, rows)
    result = remove_repeated_spans(docs)
    assert result.columns == docs.columns
    expected = [(1, "ab"), (2, "cd"), (4, None), (5, ""), (6, "ok")]
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert find_repeated_spans(make_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_repeated_spans(make_corpus(spark, []), min_length=3)
