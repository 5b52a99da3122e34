import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm.language import (
    sample_passages,
    identify_languages,
    train_language_models,
)
from roomtide.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, edge_case_rows

# Synthetic test sentences.
ENGLISH = (
    "the weather in the north is nothing that they would think worth writing home about"
)
GERMAN = "das wetter im norden ist nicht so schön dass sich ein brief nach hause lohnen würde"


@pytest.fixture(scope="module")
def languages(spark):
    rows = list(enumerate([ENGLISH, GERMAN, GERMAN, "unlabelled", "123", None]))
    return train_language_models(
        make_corpus(spark, rows, lang=["en", "de", "de", None, "digits", "none"])
    )


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=40))
def test_count_phrases_uses_greedy_longest_match(sample, text):
    expected = start = 0
    while start < len(text):
        ends = (
            end for end in range(start + 1, len(text) + 1) if text[start:end] in sample
        )
        start, expected = max(ends, default=start + 1), expected + 1
    padded_bytes = np.frombuffer(text.encode().ljust(41, b"\0"), np.uint8)[:, None]
    assert SuffixAutomaton(sample.encode()).count_phrases(padded_bytes).tolist() == [
        expected
    ]


def test_classifies_full_text_and_marks_text_without_letters_undetermined(
    spark, languages
):
    mixed_text = f"{ENGLISH} " * 500 + f"{GERMAN} " * 2000
    texts = ["They think the NORTH is worth it!", "Ist das schön?", mixed_text, "1 + 2"]
    rows = list(enumerate(texts, 1))
    result = identify_languages(
        make_corpus(spark, rows + edge_case_rows()), languages
    ).collect()
    assert list(languages) == ["de", "en"] and len(result) == len(
        rows + edge_case_rows()
    )
    predicted = {row.doc_id: row.lang_pred for row in result}
    assert [predicted[doc_id] for doc_id in (1, 2, 3)] == ["en", "de", "de"]
    assert {predicted[doc_id] for doc_id in (4, 900, 901, 902)} == {"und"}
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in result)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [(["b", "a"], ("a", 0.0)), (["b"], ("b", 1.0)), ([], ("und", 0.0))],
)
def test_handles_ties_and_fewer_than_two_languages(spark, labels, expected):
    models = train_language_models(
        make_corpus(spark, [(1, ENGLISH)] * len(labels), lang=labels)
    )
    assert (
        identify_languages(make_corpus(spark, [(1, "the north")]), models).first()[1:3]
        == expected
    )


def test_empty_input_returns_no_rows(spark, languages):
    assert identify_languages(make_corpus(spark, []), languages).count() == 0


def test_samples_lowest_hashes_for_common_and_rare_languages(spark):
    lang_expr = "CASE WHEN id < 3 THEN 'rare' WHEN id < 23 THEN 'just enough' ELSE 'hot' END AS lang"
    passages = spark.range(30_000).selectExpr(lang_expr, "string(id) AS passage")
    ranked = (
        passages.selectExpr("*", "xxhash64(passage) AS chance")
        .orderBy("chance")
        .collect()
    )
    expected = [
        row[:2]
        for lang in ("rare", "just enough", "hot")
        for row in [row for row in ranked if row.lang == lang][:20]
    ]
    assert_same_rows(sample_passages(passages, 20), expected)
