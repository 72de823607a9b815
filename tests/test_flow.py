"""Tests comparing score propagation over tiled edges with dense matrix multiplication."""

import numpy as np
import pytest

from lexitide.operators.graph import flow
from tests.support import rows


def test_advance_handles_hub_node_empty_tiles_and_uneven_blocks(spark, monkeypatch):
    monkeypatch.setattr(flow, "TILE_EDGES", 2)
    edges = [(0, node, 0.05) for node in range(10)] + [(4, 0, 0.8), (10, 4, 0.5)]
    tiled_flow = flow.Flow.of(
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT, share DOUBLE"),
        11,
        len(edges),
    )
    assert (tiled_flow.n_blocks, tiled_flow.tiles.count()) == (3, 5)

    weight_matrix = np.zeros((11, 11))
    scores = np.arange(11.0)
    for src, dst, weight in edges:
        weight_matrix[dst, src] = weight
    actual = rows(
        tiled_flow.advance(
            spark.range(11).selectExpr("id AS node", "double(id) AS score"), 2
        )
    )
    assert dict(actual) == pytest.approx(
        dict(enumerate(1 + weight_matrix @ (1 + weight_matrix @ scores)))
    )
