"""Tests for the predefined plans and the pipeline, using synthetic and handcrafted corpora."""

import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roomtide.llm import plans
from roomtide.llm.vocabulary import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, edge_case_rows, random_text
from tests.llm.test_repeats import brute_force
from tests.llm.test_tokens import library_ids, pack_ids


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return (
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(plans.VOCABULARY))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "benchmark_leaks", "near_duplicate_components"]
)
def test_plans_match_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = connection.execute(plans.get_reference_sql(name)).fetchall()
    assert expected
    assert_same_rows(getattr(plans, name)(spark, folder), expected)


def test_repeated_passages_match_brute_force(spark, folder, texts):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in brute_force(texts, 200)
    ]
    assert_same_rows(plans.repeated_passages(spark, folder), expected)


def test_encoding_digests_match_reference_tokenizer(spark, folder, texts, library):
    expected = []
    for doc_id, text in texts:
        ids = library_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(pack_ids(ids)), sha256(decoded.encode()))
        )
    assert_same_rows(plans.encoding_digests(spark, folder), expected)
    counts = plans.token_counts(spark, folder).select("doc_id", "n_tokens")
    assert_same_rows(counts, [row[:2] for row in expected])


def test_licence_scan_finds_all_documents_with_licence_notices(spark, folder, texts):
    expected = [
        (doc_id,) for doc_id, text in texts if re.search("Licen|rights reserved", text)
    ]
    assert expected
    result = plans.licence_scan(spark, folder).filter("size(licences) > 0")
    assert_same_rows(result.select("doc_id"), expected)


def test_language_prediction_accuracy_on_held_out_documents(spark, data_root):
    folder = data_root / "sf0.01"
    held_out = plans.language_predictions(spark, str(folder)).filter("held_out")
    labelled = held_out.join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )
    assert labelled.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.95


def test_shard_assignments_exclude_text_from_shuffle(spark, folder):
    plan = (
        plans.shard_assignments(spark, folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "text#" not in plan.partition("BroadcastHashJoin")[0] and "row#" not in plan


def test_pipeline_removes_duplicate_low_quality_and_contaminated_text(
    spark, tmp_path, library
):
    item = random_text("item", 20)
    passage = random_text("passage", 60)
    text = random_text(1, 200)
    rows = [
        (1, text),
        (2, text),
        (3, f"{text} and a little more"),
        (4, "too short"),
        (5, f"{random_text(5, 80)}+{passage}"),
        (6, f"{random_text(6, 80)}-{passage}"),
        (7, f"{random_text(7, 80)} {item}"),
    ]
    make_corpus(spark, rows, source=["site"] * 7).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = [(1, text), (5, f"{random_text(5, 80)}+"), (6, f"{random_text(6, 80)}-")]
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids"),
        [
            (doc_id, pack_ids(library_ids(library, retained)))
            for doc_id, retained in expected
        ],
    )


@pytest.mark.parametrize(
    ("rows", "counts"), [(edge_case_rows(), [6, 10, 9, 11, 11]), ([], [0] * 5)]
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, rows, counts):
    docs = make_corpus(
        spark, rows, **dict.fromkeys(["lang", "source", "n_chars"], [None] * len(rows))
    )
    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]
    assert [len(result.collect()) for result in results] == counts
    assert all(result.columns == docs.columns for result in results[:-1])
