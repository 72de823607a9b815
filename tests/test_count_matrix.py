"""Tests for shuffle behavior when aggregating over a tiled count matrix."""

import numpy as np

from lexitide.operators.count_matrix import build_tiled_matrix, sum_over_tiles
from tests.support import physical_plan, rows


def test_sum_over_tiles_shuffles_vectors_but_not_tiles(spark):
    counts_df = spark.range(60).selectExpr(
        "id DIV 3 AS id", "id % 3 AS term", "2L AS count"
    )
    matrix = build_tiled_matrix(counts_df, whole_rows=True)
    totals_df = sum_over_tiles(
        matrix, None, lambda tile, _: tile.by_term(np.ones((len(tile.ids), 1)))
    )
    assert physical_plan(totals_df).count("Exchange") == 2
    assert rows(totals_df.select("key", "vector")) == [
        (term, [40.0]) for term in range(3)
    ]
