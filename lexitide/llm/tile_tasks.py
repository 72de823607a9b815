"""Helpers for running NumPy code on the tiles produced by :mod:`lexitide.llm.linking`."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexitide.llm.arrays import run_start_mask

TileComparator = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def map_tiles(tiled: DataFrame, compare: TileComparator, schema: str) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, with right-side rows sorted first within each tile.

    Most tiles have only a few rows, so the overhead of one call per tile, as in a grouped map, would dominate.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = np.flatnonzero(run_start_mask(rows["tile"].to_numpy()))[
                -1
            ]
            pending = [rows[last_tile_start:]]
            if last_tile_start:
                yield from compare(rows[:last_tile_start])
        for rows in pending:
            yield from compare(rows)

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "is_left")
        .mapInArrow(process_partition, schema)
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets containing each pair ``a[i], b[i]`` in place (vectorized union-find).

    ``roots`` maps each element to the smallest member of its set. This lets a task emit one
    member-to-root edge per member instead of every pair it found.
    """
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
