from collections import Counter, defaultdict

import pytest

from roomtide.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, edge_case_rows, random_text


def verify_and_get_shard_sizes(result, rows):
    """Assert that all rows are present and slots are contiguous, then return bytes per shard."""
    expected = [(doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.text, row.size) for row in result], expected)
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shards_are_balanced_despite_hot_key(spark):
    rows = [
        (n, random_text(n // 6, 5 + n // 6 % 20) if n % 3 else random_text("hot", 15))
        for n in range(9000)
    ]
    result = assign_shards(make_corpus(spark, rows), 16).collect()
    sizes = verify_and_get_shard_sizes(result, rows)
    assert sorted(sizes) == list(range(16))
    assert all(
        size == pytest.approx(sizes.total() / 16, rel=0.015) for size in sizes.values()
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in result}
    )
    assert {text for text, count in shards_per_text.items() if count > 1} == {
        random_text("hot", 15)
    }
    assert_same_rows(
        assign_shards(make_corpus(spark, rows[::-1]).repartition(5), 16), result
    )


@pytest.mark.parametrize("rows", [[], [(1, "x")], [(1, "x")] * 500, edge_case_rows()])
def test_assigns_all_rows_for_edge_case_inputs(spark, rows):
    docs = make_corpus(spark, rows)
    result = assign_shards(docs, 4)
    assert result.columns == [*docs.drop("size").columns, "size", "shard", "slot"]
    assert set(verify_and_get_shard_sizes(result.collect(), rows)) <= set(range(4))


def test_output_is_partitioned_by_shard(spark, tmp_path):
    rows = [(n, random_text(n, 10)) for n in range(200)]
    write_shards(make_corpus(spark, rows), str(tmp_path / "shards"), 3)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    verify_and_get_shard_sizes(
        spark.read.parquet(str(tmp_path / "shards")).collect(), rows
    )
