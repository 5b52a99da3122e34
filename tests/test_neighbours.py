"""Tests that optimised neighbour searches match a brute-force pairwise comparison."""

import numpy as np
import pandas as pd
import pytest
from roomtide.models.components import connected_components
from tests.compare import assert_same_rows
from tests.samples import make_df

EDGE_SCHEMA = {"id": "bigint", "other": "bigint"}


def edge_case_vectors():
    """Return sparse points, a dense cluster, duplicates, grid points with tied distances and an outlier."""
    rng = np.random.default_rng(9)
    vectors = np.vstack(
        [
            rng.uniform(0, 9, (300, 3)),
            rng.normal(4, 0.05, (200, 3)),
            np.full((250, 3), 7.0),
            rng.integers(20, 24, (60, 3)),
            [[500, 500, 500]],
        ]
    )
    return rng.permutation(vectors)


def make_points(spark, vectors):
    return make_df(
        spark,
        list(enumerate(vectors.tolist())),
        {"id": "bigint", "vector": "array<double>"},
    )


@pytest.mark.parametrize("broadcast_rows", [-1, 1000])
def test_finds_connected_components_in_chain_and_star_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("roomtide.operators.balanced.BROADCAST_ROWS", broadcast_rows)
    chain = [(node, node + 1) for node in range(150)]
    star = [(2**60 + leaf, 1000) for leaf in range(100)]
    edges_df = make_df(
        spark, [*chain, *star, (-5, -5), (500, 501), (501, 500)], EDGE_SCHEMA
    )
    assert_same_rows(
        connected_components(edges_df),
        [(node, 0, 151) for node in range(151)]
        + [
            (node, 1000, 101)
            for node in {endpoint for edge in star for endpoint in edge}
        ]
        + [(-5, -5, 1), (500, 500, 2), (501, 500, 2)],
    )
