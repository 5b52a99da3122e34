import re
from collections import Counter

import pytest

from roomtide.llm.quality import drop_low_quality, evaluate_quality
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, edge_case_rows, random_text


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    dup_words = len(
        {i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)}
    )
    symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * dup_words > len(words)
    dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbols,
        dup_lines,
        dup_words,
        failed,
    )


def test_metrics_match_brute_force_at_thresholds_and_on_edge_cases(spark):
    repeated = f"{random_text(1, 25)}\n{random_text(1, 25)}\n"
    texts = [
        random_text(2, 49),
        random_text(2, 50),
        repeated + random_text(3, 50),
        repeated + random_text(3, 49),
    ]
    texts += ["a a a a", "a a a"]
    rows = [
        *enumerate([*texts, "x\r\nx\nx\n \n \n#*$%&|<>! 😀\x0by\x0c"]),
        *edge_case_rows(),
    ]
    result = evaluate_quality(
        make_corpus(spark, rows, source=[None] * len(rows))
    ).collect()
    assert_same_rows([row[:7] for row in result], [brute_force(*row) for row in rows])
    assert all(row.kept != row.base_failed for row in result)
    passed_by_doc = {row.doc_id: row.kept for row in result}
    assert [passed_by_doc[doc_id] for doc_id in range(4)] == [False, True, True, False]


def test_host_filter_drops_low_quality_hosts_unless_sample_is_small(
    spark, no_broadcasts
):
    page_counts = {f"site{n}.example": (38, 2) for n in range(20)}
    page_counts |= {"farm.example": (10, 90), "tiny.example": (1, 2)}
    pages = [
        (
            f"https://{'WWW.' * (n % 2)}{host}:443/{n}",
            random_text(n, 60) if n < n_good else "junk",
        )
        for host, (n_good, n_bad) in page_counts.items()
        for n in range(n_good + n_bad)
    ]
    docs = make_corpus(
        spark, list(enumerate(t for _, t in pages)), source=[url for url, _ in pages]
    )
    result = evaluate_quality(docs).collect()
    n_passed = Counter(row.host for row in result if row.kept)
    assert (
        n_passed["farm.example"],
        n_passed["tiny.example"],
        n_passed["site0.example"],
    ) == (0, 1, 38)
    failure_rates = {row.host: row.host_failure_rate for row in result}
    assert 0.05 < failure_rates["site0.example"] < failure_rates["tiny.example"] < 0.5
    assert failure_rates["farm.example"] == pytest.approx(0.9, abs=0.03)
    filtered_docs = drop_low_quality(docs)
    assert (filtered_docs.columns, filtered_docs.count()) == (
        docs.columns,
        n_passed.total(),
    )


@pytest.mark.parametrize("rows", [[], [(1, random_text(1, 60))]])
def test_handles_input_too_small_to_estimate_prior(spark, rows):
    result = evaluate_quality(make_corpus(spark, rows, source=["one"] * len(rows)))
    assert [row.kept for row in result.collect()] == [True] * len(rows)
