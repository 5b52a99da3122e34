"""Models are evaluated on the held-out day and must be free of target leakage."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from roomtide.models.linear import fit_correction, fit_probability
from roomtide.models.ranges import compute_normal_ranges
from roomtide.models.room_types import cluster_co2_profiles
from roomtide.plans.statements import load_plain_sql
from roomtide.schemas import STORED_SCHEMA
from tests.compare import assert_same_rows, connect_with_tables
from tests.samples import at, make_df

NOON = datetime(2026, 9, 17, 12)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def sql(data_dir, statement):
    with connect_with_tables(data_dir) as connection:
        return connection.execute(statement).fetchall()


def rmse(rows, prediction_col, label_col):
    return np.sqrt(
        np.mean([(row[prediction_col] - row[label_col]) ** 2 for row in rows])
    )


@pytest.mark.parametrize(
    "levels", [[500, 500, 900], [500] * 300 + [501, 502, 503, 4000]]
)
def test_assigns_one_cluster_per_profile_when_few_are_distinct(spark, levels):
    rows = [
        (sensor, at(hours=3 * slot), None, None, co2)
        for sensor, co2 in enumerate(levels)
        for slot in range(8)
    ]
    rank_by_level = {level: rank for rank, level in enumerate(sorted(set(levels)))}
    assert_same_rows(
        cluster_co2_profiles(
            make_df(spark, [*rows, (-1, at(), None, None, 700)], STORED_SCHEMA)
        ),
        [
            (sensor, float(level), rank_by_level[level], 0.0)
            for sensor, level in enumerate(levels)
        ],
    )


def test_linear_models_fit_small_training_set(spark):
    train_df = spark.range(9).selectExpr("double(id) AS x")
    probability_col = fit_probability(train_df, ["x"], F.col("x") > 4)
    correction_col = fit_correction(train_df, ["x"], 2 * F.col("x") + 1)
    probs, corrections = zip(
        *train_df.orderBy("x").select(probability_col, correction_col).collect()
    )
    assert list(probs) == sorted(set(probs)) and probs[0] < 0.1 and probs[-1] > 0.9
    assert corrections == pytest.approx(range(1, 18, 2), abs=0.05)


@pytest.mark.parametrize("count, mean", [(0, 0.0), (1, 7.0), (1000, 7.0)])
def test_constant_label_predicts_smoothed_rate_or_mean(spark, count, mean):
    train_df = spark.range(count).selectExpr("double(id) AS x")
    prediction_cols = fit_probability(train_df, ["x"], F.lit(False)), fit_correction(
        train_df, ["x"], F.lit(7)
    )
    predictions = (
        spark.range(1).selectExpr("3.0D AS x").select(*prediction_cols).first()
    )
    assert tuple(predictions) == pytest.approx((1 / (count + 2), mean), rel=0.01)


@pytest.mark.parametrize("broadcast_rows", [-1, 1000])
def test_values_at_exactly_three_sigma_are_not_clipped(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("roomtide.operators.balanced.BROADCAST_ROWS", broadcast_rows)
    rows = [
        (deviation, at(), value / 100)
        for deviation in range(40)
        for value in [2137] * 17 + [2137 - deviation, 2137 + deviation]
    ]
    ranges_df = compute_normal_ranges(make_df(spark, rows))
    assert_same_rows(ranges_df.select("kept", "removed"), [(19, 0)] * 40)
