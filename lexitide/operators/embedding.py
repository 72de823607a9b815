"""Compute dense embeddings from item-context counts by randomised low-rank approximation."""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.operators.count_matrix import (
    CountMatrix,
    Tile,
    as_matrix,
    hash_to_uniform,
    sum_over_tiles,
)
from lexitide.sources.scratch import checkpoint

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VECTORS_PER_STEP = 1 << 12


def embed_rows(
    matrix: CountMatrix, mean_total: float, dimensions: int, iterations: int
) -> DataFrame:
    """Return ``(id, vector)`` with a unit-length embedding for each row of the matrix.

    Each count is divided by the square roots of its row and term totals, both regularised by adding ``mean_total``,
    so that neither common nor rare ones dominate (Qin and Rohe, 2013). The rows are then projected onto random
    directions, seeded by each term's hash, that ``iterations`` power iterations refine towards the leading singular
    vectors (Halko, Martinsson and Tropp, 2011). More iterations favour broad classes over fine distinctions.

    The last element of every intermediate vector holds the total of its row or term.
    """
    if dimensions < 1:
        raise ValueError(f"dimensions must be at least 1, not {dimensions}")
    terms = sum_over_tiles(
        matrix, None, lambda tile, _: tile.by_term(np.ones((len(tile.ids), 1)))
    )
    rows = sum_over_tiles(
        matrix, terms, partial(_project_at_random, mean_total, dimensions)
    )
    for _ in range(iterations):
        terms = checkpoint(
            sum_over_tiles(matrix, rows, partial(_project_back, mean_total))
        )
        rows = sum_over_tiles(
            matrix,
            terms,
            partial(
                _project,
                mean_total,
                _compute_whitening_matrix(terms, mean_total, dimensions),
            ),
        )
    rows = rows.select("key", F.slice("vector", 1, dimensions).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    norms = F.array_repeat(F.greatest(norm, F.lit(1e-30)), dimensions)
    return rows.select(
        "key", F.zip_with("vector", norms, lambda a, b: (a / b).cast("float"))
    ).toDF("id", "vector")


def _project_at_random(
    mean_total: float, dimensions: int, tile: Tile, totals: np.ndarray
) -> tuple:
    def compute_directions(batch: slice) -> np.ndarray:
        return (hash_to_uniform(tile.terms[batch], dimensions) - 0.5) / np.sqrt(
            totals[batch] + mean_total
        )

    return tile.by_row(
        _fill_with_ones_column(
            np.empty((len(totals), dimensions + 1), np.float32), compute_directions
        )
    )


def _project_back(mean_total: float, tile: Tile, rows: np.ndarray) -> tuple:
    return tile.by_term(
        _fill_with_ones_column(
            rows, lambda batch: rows[batch, :-1] / (rows[batch, -1:] + mean_total)
        )
    )


def _project(
    mean_total: float, whitening: np.ndarray, tile: Tile, terms: np.ndarray
) -> tuple:
    def compute_directions(batch: slice) -> np.ndarray:
        return terms[batch, :-1] / (terms[batch, -1:] + mean_total) @ whitening

    return tile.by_row(
        _fill_with_ones_column(np.empty(terms.shape), compute_directions)
    )


def _fill_with_ones_column(
    vectors: np.ndarray, compute_batch: Callable[[slice], np.ndarray]
) -> np.ndarray:
    """Fill ``vectors`` in place, batch by batch, with the output of ``compute_batch`` and a last column of ones."""
    for start in range(0, len(vectors), _VECTORS_PER_STEP):
        batch = slice(start, start + _VECTORS_PER_STEP)
        vectors[batch, :-1], vectors[batch, -1] = compute_batch(batch), 1
    return vectors


def _compute_whitening_matrix(
    terms: DataFrame, mean_total: float, dimensions: int
) -> np.ndarray:
    """Compute the transform that makes the projection directions orthonormal, from their Gram matrix."""

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(pa.chunked_array([batch["vector"]])).astype(np.float64)
            directions = vectors[:, :-1] / np.sqrt(vectors[:, -1:] + mean_total)
            yield pa.record_batch(
                {
                    "cell": np.arange(dimensions**2),
                    "product": (directions.T @ directions).ravel(),
                }
            )

    products = terms.select("vector").mapInArrow(
        compute_partial_gram, "cell BIGINT, product DOUBLE"
    )
    gram = np.zeros((dimensions, dimensions))
    for cell, product in products.groupBy("cell").sum("product").collect():
        gram.flat[cell] = product
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues.max(), eigenvalues, np.inf)
    )
