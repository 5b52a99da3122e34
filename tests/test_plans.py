"""Tests that plans with a plain SQL equivalent match its rows, column names and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roomtide.plans.catalog import PLANS
from roomtide.plans.statements import has_plain_sql, load_plain_sql
from tests.compare import (
    assert_matches_plain_sql,
    assert_same_rows,
    connect_with_tables,
)

PLANS_WITH_SQL = [name for name in PLANS if has_plain_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_data, empty_data):
    """Run the selected cases concurrently, since each is too small to use more than one core."""
    data_dirs = {
        "given": str(data_root / "sf0.001"),
        "odd": odd_data,
        "empty": empty_data,
    }

    def compare(name, dataset):
        assert_matches_plain_sql(
            PLANS[name](spark, data_dirs[dataset]), name, data_dirs[dataset]
        )

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [item.callspec.params["case"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(compare, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", ["recent_alerts", "sensor_average_series", "sensor_list"]
)
def test_dashboard_plans_match_sql_row_order(spark, odd_data, name):
    expected = connect_with_tables(odd_data).execute(load_plain_sql(name)).fetchall()
    rows = PLANS[name](spark, odd_data).collect()
    assert [row[0] for row in rows] == [row[0] for row in expected]


def test_live_curation_deduplicates_within_each_micro_batch(spark, odd_data):
    curated_df = PLANS["stream_curate_live"](spark, odd_data)
    keys_sql = (
        f"SELECT DISTINCT sensor_id, timestamp FROM ({load_plain_sql('decode_typed')})"
    )
    expected = connect_with_tables(odd_data).execute(keys_sql).fetchall()
    assert_same_rows(curated_df.select("sensor_id", "timestamp").distinct(), expected)
    assert curated_df.select("ingest_ts").distinct().count() > 1
    assert (
        curated_df.dropDuplicates(["ingest_ts", "sensor_id", "timestamp"]).count()
        == curated_df.count()
    )
