"""Distributed operations for fitting models on a sparse count matrix with any number of rows and terms.

The matrix is partitioned once into tiles of bounded size. A model is a ``(key, vector, tiles)`` table with one
vector per row or per term, and the tiles that need it. Each pass shuffles the vectors to those tiles, runs a
vectorized computation per tile, and sums the results by key. However frequent a term is, its vector is sent
only once per tile. The tiles themselves are not reshuffled.
"""

import math
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.operators.placement import (
    materialize_by_partition_id,
    group_by_partition_id,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each vector is shuffled once per tile, so tiles are as large as a task's memory comfortably allows.
TILE_ENTRIES = 2_000_000
_DIMENSIONS_PER_STEP = 8
_FIELD_TYPES = {
    "ids": np.int64,
    "terms": np.int64,
    "row": np.int32,
    "column": np.int32,
    "counts": np.float32,
}


class Tile(NamedTuple):
    """A sparse block in row-major COO format. ``row`` and ``column`` index the sorted ``ids`` and ``terms``."""

    ids: np.ndarray
    terms: np.ndarray
    row: np.ndarray
    column: np.ndarray
    counts: np.ndarray

    def by_row(
        self, term_vectors: np.ndarray, dtype: type = np.float32
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row ids and the product of the count matrix with ``term_vectors``."""
        product = np.empty((len(self.ids), term_vectors.shape[1]), dtype)
        row = self.row.astype(np.intp)
        for start in range(0, term_vectors.shape[1], _DIMENSIONS_PER_STEP):
            dim_slice = slice(start, start + _DIMENSIONS_PER_STEP)
            sums = [
                np.bincount(row, self.counts * v[self.column])
                for v in term_vectors[:, dim_slice].T.copy()
            ]
            product[:, dim_slice] = np.stack(sums, 1)
        return self.ids, product

    def by_term(
        self, row_vectors: np.ndarray, dtype: type = np.float32
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and the product of the transposed count matrix with ``row_vectors``."""
        return Tile(self.terms, self.ids, self.column, self.row, self.counts).by_row(
            row_vectors, dtype
        )


TileStep = Callable[[Tile, np.ndarray], tuple[np.ndarray, np.ndarray]]


class CountMatrix(NamedTuple):
    """Materialized tiles, one per DataFrame row, and the maximum number of tiles."""

    tiles: DataFrame
    n_tiles: int


def build_tiled_matrix(materialized_counts: DataFrame, whole_rows: bool) -> CountMatrix:
    """Partition ``(id, term, count)`` entries with 64-bit keys into tiles. Rows may span tiles unless ``whole_rows``."""
    parallelism = materialized_counts.sparkSession.sparkContext.defaultParallelism
    target_tiles = max(
        parallelism, math.ceil(materialized_counts.count() / TILE_ENTRIES)
    )
    grid_cols = 1 if whole_rows else math.isqrt(target_tiles)
    grid_rows = math.ceil(target_tiles / grid_cols)
    tile_id = F.expr(
        f"int(pmod(xxhash64(id), {grid_rows}) * {grid_cols} + pmod(xxhash64(term), {grid_cols})) AS tile"
    )

    def serialize_tile(entries: pa.Table) -> pa.Table:
        (ids, row), (terms, column) = _factorize(entries["id"]), _factorize(
            entries["term"]
        )
        order = np.argsort(row.astype(np.int64) * len(terms) + column)
        counts = entries["count"].to_numpy().astype(np.float32)
        fields = zip(
            _FIELD_TYPES.items(),
            Tile(ids, terms, row[order], column[order], counts[order]),
        )
        serialized = {
            name: [values.astype(dtype).tobytes()] for (name, dtype), values in fields
        }
        return pa.table({"tile": entries["tile"][:1], **serialized})

    schema = ", ".join(["tile INT", *(f"{name} BINARY" for name in _FIELD_TYPES)])
    entries = group_by_partition_id(
        materialized_counts.select(tile_id, "id", "term", "count"),
        "tile",
        grid_rows * grid_cols,
    )
    return CountMatrix(
        materialize_by_partition_id(
            entries.applyInArrow(serialize_tile, schema), "tile", grid_rows * grid_cols
        ),
        grid_rows * grid_cols,
    )


def sum_over_tiles(
    matrix: CountMatrix, model: DataFrame | None, step: TileStep
) -> DataFrame:
    """Apply ``step`` to every tile and sum the results by key to produce the next model.

    ``step`` takes a tile and its vectors from ``model`` in key order, and returns keys and vectors.
    """

    def run_step(serialized: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        tile = Tile(
            *(
                np.frombuffer(serialized[name][0].as_buffer(), dtype)
                for name, dtype in _FIELD_TYPES.items()
            )
        )
        keys, vectors = step(
            tile,
            _to_ordered_matrix(
                tile_vectors["vector"], np.argsort(tile_vectors["key"].to_numpy())
            ),
        )
        return pa.table(
            {
                "key": keys,
                "vector": _matrix_to_list_array(vectors),
                "tile": pa.repeat(serialized["tile"][0], len(keys)),
            }
        )

    def sum_by_key(partials: pa.Table) -> pa.Table:
        keys = partials["key"].to_numpy()
        tiles = partials["tile"].to_numpy()
        order = np.lexsort((tiles, keys))
        keys, starts = np.unique(keys[order], return_index=True)
        tiles = pa.ListArray.from_arrays(
            np.append(starts, len(partials)).astype(np.int32), tiles[order]
        )
        vectors = _to_ordered_matrix(partials["vector"], order)
        sums = np.empty((len(keys), vectors.shape[1]), np.float32)
        for dim_start in range(0, vectors.shape[1], _DIMENSIONS_PER_STEP):
            dim_slice = slice(dim_start, dim_start + _DIMENSIONS_PER_STEP)
            sums[:, dim_slice] = np.add.reduceat(
                vectors[:, dim_slice], starts, dtype=np.float64
            )
        return pa.table(
            {"key": keys, "vector": _matrix_to_list_array(sums), "tiles": tiles}
        )

    schema = "key BIGINT, vector ARRAY<FLOAT>, tiles ARRAY<INT>"
    model = (
        matrix.tiles.sparkSession.createDataFrame([], schema)
        if model is None
        else model
    )
    vectors = group_by_partition_id(
        model.select(F.explode("tiles").alias("tile"), "key", "vector"),
        "tile",
        matrix.n_tiles,
    )
    cogrouped = matrix.tiles.groupBy("tile").cogroup(vectors)
    partials = cogrouped.applyInArrow(
        run_step, "key BIGINT, vector ARRAY<FLOAT>, tile INT"
    )
    partials = partials.withColumn(
        "group", F.pmod("key", F.lit(matrix.n_tiles)).cast("int")
    )
    return group_by_partition_id(partials, "group", matrix.n_tiles).applyInArrow(
        sum_by_key, schema
    )


def hash_to_uniform(keys: np.ndarray, width: int) -> np.ndarray:
    """Hash each 64-bit key to ``width`` deterministic pseudorandom numbers between 0 and 1."""
    # The increment and the two multipliers of the SplitMix64 generator.
    state = keys.view(np.uint64)[:, None] + np.arange(
        1, width + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
    return ((state >> np.uint64(41)).astype(np.float32) + 0.5) / 2**23


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))


def _factorize(keys: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    distinct = keys.unique().sort()
    return distinct.to_numpy(), pc.index_in(keys, distinct).to_numpy()


def _to_ordered_matrix(vectors: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Convert the vectors to a matrix with rows in the given order, copying the data only once."""
    matrix = np.empty(
        (len(vectors), len(vectors[0]) if len(vectors) else 0), np.float32
    )
    target_rows = np.argsort(order)
    for chunk in vectors.chunks:
        matrix[target_rows[: len(chunk)]] = (
            chunk.flatten().to_numpy().reshape(len(chunk), matrix.shape[1])
        )
        target_rows = target_rows[len(chunk) :]
    return matrix


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float32, copy=False).ravel()
    )
